-- Operations on-time rows, each under its own tab and under 'all'.
WITH daily AS ({{otd_daily_ops}}),
kept AS (SELECT * FROM daily WHERE business_unit_l2 IS NOT NULL AND business_unit_l2 <> ''),
own AS (
  SELECT coalesce(t.tab, 'other') AS tab, d.report_date, d.business_unit_l1, d.business_unit_l2,
         d.shipped_case_count, d.on_time_case_count
  FROM kept d LEFT JOIN tabs t ON t.business_unit_l2 = d.business_unit_l2
),
assigned AS (
  SELECT * FROM own
  UNION ALL
  SELECT 'all', report_date, business_unit_l1, business_unit_l2, shipped_case_count,
         on_time_case_count FROM own
)
SELECT a.tab, t.tab_order, a.report_date, a.business_unit_l1, a.business_unit_l2,
       a.shipped_case_count, a.on_time_case_count
FROM assigned a LEFT JOIN tabs t ON t.tab = a.tab
