-- Every tab's operations scorecard over 28 days up to each day.
WITH parts AS (
  SELECT report_date, business_unit_l2, revenue, NULL AS bookings, NULL AS otd_shipped, NULL AS on_time, NULL AS tat_cases, NULL AS tat_sum,
         NULL AS remake_shipped, NULL AS remakes, NULL AS lab_fault FROM ({{revenue_daily_ops}})
  UNION ALL SELECT report_date, business_unit_l2, NULL, bookings, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM ({{bookings_daily_l2}})
  UNION ALL SELECT report_date, business_unit_l2, NULL, NULL, otd_shipped, on_time, tat_cases, tat_sum, remake_shipped, remakes, lab_fault
  FROM ({{ops_ratio_daily}})
),
own AS (SELECT p.*, coalesce(t.tab, 'other') AS tab FROM parts p LEFT JOIN tabs t ON t.business_unit_l2 = p.business_unit_l2),
tagged AS (SELECT * FROM own UNION ALL SELECT * REPLACE ('all' AS tab) FROM own),
days AS (SELECT CAST(d AS DATE) AS end_date FROM generate_series(DATE '2024-04-28', DATE '2026-06-09', INTERVAL 1 DAY) s(d)),
sums AS (
  SELECT end_date, tab, sum(revenue) AS revenue, sum(bookings) AS bookings, sum(otd_shipped) AS otd_shipped, sum(on_time) AS on_time,
         sum(tat_cases) AS tat_cases, sum(tat_sum) AS tat_sum, sum(remake_shipped) AS remake_shipped, sum(remakes) AS remakes, sum(lab_fault) AS lab_fault
  FROM days JOIN tagged ON report_date BETWEEN end_date - 27 AND end_date GROUP BY ALL
)
SELECT end_date - 27 AS start_date, end_date, t.tab_order, t.tab, CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST(bookings AS DECIMAL(28,2)) AS bookings,
       CAST(on_time AS DOUBLE) / nullif(otd_shipped, 0) AS otd, 1 - CAST(lab_fault AS DOUBLE) / nullif(remake_shipped, 0) AS quality,
       CAST(tat_sum AS DOUBLE) / nullif(tat_cases, 0) AS tat, CAST(remakes AS DOUBLE) / nullif(remake_shipped, 0) AS remake_rate
FROM days CROSS JOIN tabs t LEFT JOIN sums USING (end_date, tab)
