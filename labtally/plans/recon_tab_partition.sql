-- May 2026: the nine tabs other than 'all' against 'all' for every summed measure.
WITH p AS (
  SELECT * FROM ({{ops_daily_measures}})
  WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'
    AND business_unit_l2 IS NOT NULL AND business_unit_l2 <> ''
),
own AS (
  SELECT coalesce(t.tab, 'other') AS tab, p.revenue, p.bookings, p.otd_shipped, p.on_time,
         p.tat_cases, p.tat_sum, p.remake_shipped, p.remakes, p.lab_fault
  FROM p LEFT JOIN tabs t ON t.business_unit_l2 = p.business_unit_l2
),
assigned AS (
  SELECT * FROM own
  UNION ALL
  SELECT 'all', revenue, bookings, otd_shipped, on_time, tat_cases, tat_sum, remake_shipped, remakes, lab_fault
  FROM own
),
per_tab AS (
  SELECT t.tab, sum(a.revenue) AS revenue, sum(a.bookings) AS bookings, sum(a.otd_shipped) AS otd_shipped,
         sum(a.on_time) AS on_time, sum(a.tat_cases) AS tat_cases, sum(a.tat_sum) AS tat_sum,
         sum(a.remake_shipped) AS remake_shipped, sum(a.remakes) AS remakes, sum(a.lab_fault) AS lab_fault
  FROM tabs t LEFT JOIN assigned a ON a.tab = t.tab GROUP BY 1
),
long AS (
  SELECT tab, 0 AS ord, 'revenue' AS measure, CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS v FROM per_tab
  UNION ALL SELECT tab, 1, 'bookings', coalesce(bookings, 0) FROM per_tab
  UNION ALL SELECT tab, 2, 'otd_shipped', coalesce(otd_shipped, 0) FROM per_tab
  UNION ALL SELECT tab, 3, 'on_time', coalesce(on_time, 0) FROM per_tab
  UNION ALL SELECT tab, 4, 'tat_cases', coalesce(tat_cases, 0) FROM per_tab
  UNION ALL SELECT tab, 5, 'tat_sum', coalesce(tat_sum, 0) FROM per_tab
  UNION ALL SELECT tab, 6, 'remake_shipped', coalesce(remake_shipped, 0) FROM per_tab
  UNION ALL SELECT tab, 7, 'remakes', coalesce(remakes, 0) FROM per_tab
  UNION ALL SELECT tab, 8, 'lab_fault', coalesce(lab_fault, 0) FROM per_tab
),
totals AS (
  SELECT ord, measure,
         CAST(sum(v) FILTER (WHERE tab <> 'all') AS DECIMAL(38,2)) AS parts_value,
         CAST(sum(v) FILTER (WHERE tab = 'all') AS DECIMAL(38,2)) AS all_value
  FROM long GROUP BY 1, 2
)
SELECT measure, parts_value, all_value, CAST(parts_value - all_value AS DECIMAL(38,2)) AS diff,
       parts_value = all_value AS matches
FROM totals ORDER BY ord
