-- Operations ratios per tab and Monday week, 2024-04-01 to 2026-06-08, with the change from the week before.
WITH own AS (
  SELECT coalesce(t.tab, 'other') AS tab, CAST(date_trunc('week', p.report_date) AS DATE) AS week_start,
         p.otd_shipped, p.on_time, p.tat_cases, p.tat_sum, p.remake_shipped, p.remakes, p.lab_fault
  FROM ({{ops_ratio_daily}}) p LEFT JOIN tabs t ON t.business_unit_l2 = p.business_unit_l2
  WHERE p.business_unit_l2 IS NOT NULL AND p.business_unit_l2 <> ''
    AND p.report_date BETWEEN DATE '2024-04-01' AND DATE '2026-06-14'
),
sums AS (
  SELECT tab, week_start, sum(otd_shipped) AS otd_shipped, sum(on_time) AS on_time,
         sum(tat_cases) AS tat_cases, sum(tat_sum) AS tat_sum, sum(remake_shipped) AS remake_shipped,
         sum(remakes) AS remakes, sum(lab_fault) AS lab_fault
  FROM (SELECT * FROM own UNION ALL SELECT * REPLACE ('all' AS tab) FROM own)
  GROUP BY 1, 2
),
weeks AS (
  SELECT CAST(w AS DATE) AS week_start
  FROM generate_series(DATE '2024-04-01', DATE '2026-06-08', INTERVAL 7 DAY) g(w)
),
card AS (
  SELECT t.tab_order, t.tab, w.week_start, s.*  EXCLUDE (tab, week_start)
  FROM tabs t CROSS JOIN weeks w LEFT JOIN sums s ON s.tab = t.tab AND s.week_start = w.week_start
),
vals AS (
  SELECT tab_order, tab, week_start, 0 AS ord, 'otd' AS metric, CAST(on_time AS DOUBLE) / nullif(otd_shipped, 0) AS value FROM card
  UNION ALL SELECT tab_order, tab, week_start, 1, 'quality', 1 - CAST(lab_fault AS DOUBLE) / nullif(remake_shipped, 0) FROM card
  UNION ALL SELECT tab_order, tab, week_start, 2, 'tat', CAST(tat_sum AS DOUBLE) / nullif(tat_cases, 0) FROM card
  UNION ALL SELECT tab_order, tab, week_start, 3, 'remake', CAST(remakes AS DOUBLE) / nullif(remake_shipped, 0) FROM card
)
SELECT tab_order, tab, week_start, metric, value,
       lag(value) OVER (PARTITION BY tab, metric ORDER BY week_start) AS previous_value,
       value - lag(value) OVER (PARTITION BY tab, metric ORDER BY week_start) AS change
FROM vals ORDER BY tab_order, week_start, ord
