-- Ratio metrics per tab by day and by Monday week, 2024-04-01 to 2026-06-09, with status.
WITH kept AS (
  SELECT d.*, coalesce(t.tab, 'other') AS own_tab
  FROM ({{ops_daily_measures}}) d LEFT JOIN tabs t ON t.business_unit_l2 = d.business_unit_l2
  WHERE d.business_unit_l2 <> '' AND d.report_date BETWEEN DATE '2024-04-01' AND DATE '2026-06-09'
),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-04-01', DATE '2026-06-09', INTERVAL 1 DAY) g(d)),
buckets AS (
  SELECT 'day' AS bucket, day AS bucket_start, day FROM days
  UNION ALL SELECT 'week', CAST(date_trunc('week', day) AS DATE), day FROM days
),
card AS (
  SELECT t.tab_order, t.tab, b.bucket, b.bucket_start,
         CAST(sum(on_time) AS DOUBLE) / nullif(sum(otd_shipped), 0) AS otd,
         1 - CAST(sum(lab_fault) AS DOUBLE) / nullif(sum(remake_shipped), 0) AS quality,
         CAST(sum(tat_sum) AS DOUBLE) / nullif(sum(tat_cases), 0) AS tat,
         CAST(sum(remakes) AS DOUBLE) / nullif(sum(remake_shipped), 0) AS remake
  FROM tabs t CROSS JOIN buckets b
  LEFT JOIN kept k ON k.report_date = b.day AND (t.tab = 'all' OR t.tab = k.own_tab)
  GROUP BY ALL
),
vals AS (
  SELECT tab_order, tab, bucket, bucket_start, unnest(['otd', 'quality', 'tat', 'remake']) AS metric,
         unnest([otd, quality, tat, remake]) AS value
  FROM card
)
SELECT v.*, c.cut_point,
       CASE WHEN (c.direction = 'higher' AND value >= cut_point) OR (c.direction = 'lower' AND value <= cut_point)
            THEN 'good' WHEN value IS NOT NULL THEN 'bad' END AS status
FROM vals v JOIN ({{target_resolve}}) c ON c.tab = v.tab AND c.metric = v.metric AND c.range_name = v.bucket
