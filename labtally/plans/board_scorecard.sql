-- Board scorecard for May 2026: six metrics per tab, University kept.
WITH parts AS ({{board_daily_measures}}),
in_period AS (
  SELECT * FROM parts
  WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'
    AND business_unit_l2 IS NOT NULL AND business_unit_l2 <> ''
),
own AS (
  SELECT coalesce(t.tab, 'other') AS tab, p.revenue, p.bookings, p.otd_shipped, p.on_time,
         p.tat_cases, p.tat_sum, p.remake_shipped, p.remakes, p.lab_fault
  FROM in_period p LEFT JOIN tabs t ON t.business_unit_l2 = p.business_unit_l2
),
assigned AS (
  SELECT * FROM own
  UNION ALL
  SELECT 'all', revenue, bookings, otd_shipped, on_time, tat_cases, tat_sum,
         remake_shipped, remakes, lab_fault FROM own
),
sums AS (
  SELECT tab, sum(revenue) AS revenue, sum(bookings) AS bookings,
         sum(otd_shipped) AS otd_shipped, sum(on_time) AS on_time,
         sum(tat_cases) AS tat_cases, sum(tat_sum) AS tat_sum,
         sum(remake_shipped) AS remake_shipped, sum(remakes) AS remakes, sum(lab_fault) AS lab_fault
  FROM assigned GROUP BY tab
)
SELECT t.tab_order, t.tab, t.label,
       CAST(s.revenue AS DECIMAL(28,2)) AS revenue,
       CAST(s.bookings AS DECIMAL(28,2)) AS bookings,
       CAST(s.on_time AS DOUBLE) / nullif(s.otd_shipped, 0) AS otd,
       1 - CAST(s.lab_fault AS DOUBLE) / nullif(s.remake_shipped, 0) AS quality,
       CAST(s.tat_sum AS DOUBLE) / nullif(s.tat_cases, 0) AS tat,
       CAST(s.remakes AS DOUBLE) / nullif(s.remake_shipped, 0) AS remake_rate
FROM tabs t LEFT JOIN sums s ON s.tab = t.tab
ORDER BY t.tab_order
