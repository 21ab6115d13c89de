-- All seven scorecard windows as of 2026-06-09 with their metrics.
WITH yest AS (
  SELECT CAST(max(d) AS DATE) AS yest
  FROM generate_series(DATE '2026-04-01', DATE '2026-06-08', INTERVAL 1 DAY) g(d)
  WHERE dayofweek(d) NOT IN (0, 6) AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM holidays)
),
windows AS (
  SELECT 'day' AS range_name, 0 AS range_order, DATE '2026-06-09' AS start_date,
         DATE '2026-06-09' AS revenue_end, DATE '2026-06-09' AS ratio_end
  UNION ALL SELECT 'week', 1, DATE '2026-06-08', DATE '2026-06-09', DATE '2026-06-09'
  UNION ALL SELECT 'month', 2, DATE '2026-06-01', DATE '2026-06-09', (SELECT yest FROM yest)
  UNION ALL SELECT 'quarter', 3, DATE '2026-04-01', DATE '2026-06-09', (SELECT yest FROM yest)
  UNION ALL SELECT 'year', 4, DATE '2026-01-01', DATE '2026-06-09', (SELECT yest FROM yest)
  UNION ALL
  SELECT 'day_prior' AS range_name, 5 AS range_order, (SELECT yest FROM yest) AS start_date,
         (SELECT yest FROM yest) AS revenue_end, (SELECT yest FROM yest) AS ratio_end
  UNION ALL SELECT 'prior_month', 6, DATE '2026-05-01', DATE '2026-05-31', DATE '2026-05-31'
),
kept AS (
  SELECT * FROM ({{ops_daily_measures}})
  WHERE business_unit_l2 IS NOT NULL AND business_unit_l2 <> ''
),
own AS (
  SELECT coalesce(t.tab, 'other') AS tab, p.report_date, p.revenue, p.bookings, p.otd_shipped,
         p.on_time, p.tat_cases, p.tat_sum, p.remake_shipped, p.remakes, p.lab_fault
  FROM kept p LEFT JOIN tabs t ON t.business_unit_l2 = p.business_unit_l2
),
assigned AS (
  SELECT * FROM own
  UNION ALL
  SELECT 'all', report_date, revenue, bookings, otd_shipped, on_time, tat_cases, tat_sum,
         remake_shipped, remakes, lab_fault FROM own
),
sums AS (
  SELECT w.range_name, a.tab,
    sum(CASE WHEN a.report_date BETWEEN w.start_date AND w.revenue_end THEN a.revenue END) AS revenue,
    sum(CASE WHEN a.report_date BETWEEN w.start_date AND w.revenue_end THEN a.bookings END) AS bookings,
    sum(CASE WHEN a.report_date BETWEEN w.start_date AND w.ratio_end THEN a.otd_shipped END) AS otd_shipped,
    sum(CASE WHEN a.report_date BETWEEN w.start_date AND w.ratio_end THEN a.on_time END) AS on_time,
    sum(CASE WHEN a.report_date BETWEEN w.start_date AND w.ratio_end THEN a.tat_cases END) AS tat_cases,
    sum(CASE WHEN a.report_date BETWEEN w.start_date AND w.ratio_end THEN a.tat_sum END) AS tat_sum,
    sum(CASE WHEN a.report_date BETWEEN w.start_date AND w.ratio_end THEN a.remake_shipped END) AS remake_shipped,
    sum(CASE WHEN a.report_date BETWEEN w.start_date AND w.ratio_end THEN a.remakes END) AS remakes,
    sum(CASE WHEN a.report_date BETWEEN w.start_date AND w.ratio_end THEN a.lab_fault END) AS lab_fault
  FROM assigned a JOIN windows w
    ON a.report_date BETWEEN w.start_date AND greatest(w.revenue_end, w.ratio_end)
  GROUP BY 1, 2
)
SELECT t.tab_order, t.tab, w.range_name, w.start_date, w.revenue_end, w.ratio_end,
       CAST(s.revenue AS DECIMAL(28,2)) AS revenue,
       CAST(s.bookings AS DECIMAL(28,2)) AS bookings,
       CAST(s.on_time AS DOUBLE) / nullif(s.otd_shipped, 0) AS otd,
       1 - CAST(s.lab_fault AS DOUBLE) / nullif(s.remake_shipped, 0) AS quality,
       CAST(s.tat_sum AS DOUBLE) / nullif(s.tat_cases, 0) AS tat,
       CAST(s.remakes AS DOUBLE) / nullif(s.remake_shipped, 0) AS remake_rate
FROM tabs t CROSS JOIN windows w
LEFT JOIN sums s ON s.tab = t.tab AND s.range_name = w.range_name
ORDER BY t.tab_order, w.range_order
