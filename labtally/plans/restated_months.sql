-- Operations ratios per tab and month at month close (rows arrived by its last day, UTC) against today's.
WITH closed_daily AS (
  WITH shipped_cases AS (
    SELECT * FROM main.shipped_cases
    WHERE CAST(timezone('UTC', loaded_at) AS DATE) <= last_day(report_date)
  )
  SELECT * FROM ({{ops_ratio_daily}}) x
),
current_daily AS (SELECT * FROM ({{ops_ratio_daily}}) y),
months AS (
  SELECT CAST(m AS DATE) AS report_month
  FROM generate_series(DATE '2024-04-01', DATE '2026-06-01', INTERVAL 1 MONTH) g(m)
),
metrics(ord, metric) AS (VALUES (0, 'otd'), (1, 'quality'), (2, 'tat'), (3, 'remake')),
closed_own AS (
  SELECT coalesce(t.tab, 'other') AS tab, CAST(date_trunc('month', p.report_date) AS DATE) AS report_month,
         p.otd_shipped, p.on_time, p.tat_cases, p.tat_sum, p.remake_shipped, p.remakes, p.lab_fault
  FROM closed_daily p LEFT JOIN tabs t ON t.business_unit_l2 = p.business_unit_l2
  WHERE p.business_unit_l2 IS NOT NULL AND p.business_unit_l2 <> ''
),
closed_sums AS (
  SELECT tab, report_month, sum(otd_shipped) AS otd_shipped, sum(on_time) AS on_time,
         sum(tat_cases) AS tat_cases, sum(tat_sum) AS tat_sum, sum(remake_shipped) AS remake_shipped,
         sum(remakes) AS remakes, sum(lab_fault) AS lab_fault
  FROM (SELECT * FROM closed_own UNION ALL SELECT * REPLACE ('all' AS tab) FROM closed_own)
  GROUP BY 1, 2
),
closed_vals AS (
  SELECT tab, report_month, 'otd' AS metric, CAST(on_time AS DOUBLE) / nullif(otd_shipped, 0) AS v FROM closed_sums
  UNION ALL SELECT tab, report_month, 'quality', 1 - CAST(lab_fault AS DOUBLE) / nullif(remake_shipped, 0) FROM closed_sums
  UNION ALL SELECT tab, report_month, 'tat', CAST(tat_sum AS DOUBLE) / nullif(tat_cases, 0) FROM closed_sums
  UNION ALL SELECT tab, report_month, 'remake', CAST(remakes AS DOUBLE) / nullif(remake_shipped, 0) FROM closed_sums
)
,
current_own AS (
  SELECT coalesce(t.tab, 'other') AS tab, CAST(date_trunc('month', p.report_date) AS DATE) AS report_month,
         p.otd_shipped, p.on_time, p.tat_cases, p.tat_sum, p.remake_shipped, p.remakes, p.lab_fault
  FROM current_daily p LEFT JOIN tabs t ON t.business_unit_l2 = p.business_unit_l2
  WHERE p.business_unit_l2 IS NOT NULL AND p.business_unit_l2 <> ''
),
current_sums AS (
  SELECT tab, report_month, sum(otd_shipped) AS otd_shipped, sum(on_time) AS on_time,
         sum(tat_cases) AS tat_cases, sum(tat_sum) AS tat_sum, sum(remake_shipped) AS remake_shipped,
         sum(remakes) AS remakes, sum(lab_fault) AS lab_fault
  FROM (SELECT * FROM current_own UNION ALL SELECT * REPLACE ('all' AS tab) FROM current_own)
  GROUP BY 1, 2
),
current_vals AS (
  SELECT tab, report_month, 'otd' AS metric, CAST(on_time AS DOUBLE) / nullif(otd_shipped, 0) AS v FROM current_sums
  UNION ALL SELECT tab, report_month, 'quality', 1 - CAST(lab_fault AS DOUBLE) / nullif(remake_shipped, 0) FROM current_sums
  UNION ALL SELECT tab, report_month, 'tat', CAST(tat_sum AS DOUBLE) / nullif(tat_cases, 0) FROM current_sums
  UNION ALL SELECT tab, report_month, 'remake', CAST(remakes AS DOUBLE) / nullif(remake_shipped, 0) FROM current_sums
)
SELECT t.tab_order, t.tab, m.report_month, x.metric, c.v AS closed_value, n.v AS current_value,
       n.v - c.v AS diff
FROM tabs t CROSS JOIN months m CROSS JOIN metrics x
LEFT JOIN closed_vals c ON c.tab = t.tab AND c.report_month = m.report_month AND c.metric = x.metric
LEFT JOIN current_vals n ON n.tab = t.tab AND n.report_month = m.report_month AND n.metric = x.metric
ORDER BY t.tab_order, m.report_month, x.ord
