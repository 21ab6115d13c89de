-- Ratio metrics per tab and calendar month, April 2024 to June 2026, with status.
WITH kept AS (
  SELECT * FROM ({{ops_daily_measures}})
  WHERE business_unit_l2 IS NOT NULL AND business_unit_l2 <> ''
    AND report_date >= DATE '2024-04-01' AND report_date < DATE '2026-07-01'
),
own AS (
  SELECT coalesce(t.tab, 'other') AS tab, CAST(date_trunc('month', p.report_date) AS DATE) AS report_month,
         p.otd_shipped, p.on_time, p.tat_cases, p.tat_sum, p.remake_shipped, p.remakes, p.lab_fault
  FROM kept p LEFT JOIN tabs t ON t.business_unit_l2 = p.business_unit_l2
),
assigned AS (
  SELECT * FROM own
  UNION ALL
  SELECT 'all', report_month, otd_shipped, on_time, tat_cases, tat_sum, remake_shipped, remakes, lab_fault
  FROM own
),
sums AS (
  SELECT tab, report_month, sum(otd_shipped) AS otd_shipped, sum(on_time) AS on_time,
         sum(tat_cases) AS tat_cases, sum(tat_sum) AS tat_sum, sum(remake_shipped) AS remake_shipped,
         sum(remakes) AS remakes, sum(lab_fault) AS lab_fault
  FROM assigned GROUP BY 1, 2
),
months AS (
  SELECT CAST(m AS DATE) AS report_month
  FROM generate_series(DATE '2024-04-01', DATE '2026-06-01', INTERVAL 1 MONTH) g(m)
),
card AS (
  SELECT t.tab_order, t.tab, m.report_month,
         CAST(s.on_time AS DOUBLE) / nullif(s.otd_shipped, 0) AS otd,
         1 - CAST(s.lab_fault AS DOUBLE) / nullif(s.remake_shipped, 0) AS quality,
         CAST(s.tat_sum AS DOUBLE) / nullif(s.tat_cases, 0) AS tat,
         CAST(s.remakes AS DOUBLE) / nullif(s.remake_shipped, 0) AS remake_rate
  FROM tabs t CROSS JOIN months m
  LEFT JOIN sums s ON s.tab = t.tab AND s.report_month = m.report_month
),
vals AS (
  SELECT tab_order, tab, report_month, 'otd' AS metric, otd AS value FROM card
  UNION ALL SELECT tab_order, tab, report_month, 'quality', quality FROM card
  UNION ALL SELECT tab_order, tab, report_month, 'tat', tat FROM card
  UNION ALL SELECT tab_order, tab, report_month, 'remake', remake_rate FROM card
),
cuts AS (SELECT * FROM ({{target_resolve}}) WHERE range_name = 'month')
SELECT v.tab_order, v.tab, v.report_month, v.metric, v.value, c.cut_point,
       CASE WHEN v.value IS NULL OR c.cut_point IS NULL THEN NULL
            WHEN c.direction = 'higher' THEN CASE WHEN v.value >= c.cut_point THEN 'good' ELSE 'bad' END
            ELSE CASE WHEN v.value <= c.cut_point THEN 'good' ELSE 'bad' END END AS status
FROM vals v LEFT JOIN cuts c ON c.tab = v.tab AND c.metric = v.metric
