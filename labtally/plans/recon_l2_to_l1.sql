-- May 2026: mode tables summed over unit and mode against the top-level tables.
WITH health AS (
  SELECT report_date, business_unit_l1, sum(shipped_case_count) AS shipped_case_count,
         sum(on_time_case_count) AS on_time_case_count
  FROM ({{health_by_mode}}) WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31' GROUP BY 1, 2
),
rev AS (SELECT report_date, business_unit_l1, sum(revenue) AS v
        FROM ({{revenue_by_mode}}) WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31' GROUP BY 1, 2),
bk AS (SELECT report_date, business_unit_l1, sum(bookings) AS v
       FROM ({{bookings_by_mode}}) WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31' GROUP BY 1, 2),
otd AS (SELECT * FROM ({{otd_daily_l1}}) WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'),
l AS (
  SELECT 'shipped_case_count' AS measure, report_date, business_unit_l1,
         CAST(shipped_case_count AS DECIMAL(38,2)) AS v FROM health
  UNION ALL SELECT 'on_time_case_count', report_date, business_unit_l1,
         CAST(on_time_case_count AS DECIMAL(38,2)) FROM health
  UNION ALL SELECT 'revenue', report_date, business_unit_l1, CAST(v AS DECIMAL(38,2)) FROM rev
  UNION ALL SELECT 'bookings', report_date, business_unit_l1, CAST(v AS DECIMAL(38,2)) FROM bk
),
r AS (
  SELECT 'shipped_case_count' AS measure, report_date, business_unit_l1,
         CAST(shipped_case_count AS DECIMAL(38,2)) AS v FROM otd
  UNION ALL SELECT 'on_time_case_count', report_date, business_unit_l1,
         CAST(on_time_case_count AS DECIMAL(38,2)) FROM otd
  UNION ALL SELECT 'revenue', report_date, business_unit_l1, CAST(revenue AS DECIMAL(38,2))
         FROM ({{revenue_daily_l1}}) WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'
  UNION ALL SELECT 'bookings', report_date, business_unit_l1, CAST(bookings AS DECIMAL(38,2))
         FROM ({{bookings_daily_l1}}) WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'
)
SELECT coalesce(l.measure, r.measure) AS measure,
       coalesce(l.report_date, r.report_date) AS report_date,
       coalesce(l.business_unit_l1, r.business_unit_l1) AS business_unit_l1,
       l.v AS left_value, r.v AS right_value,
       CAST(l.v - r.v AS DECIMAL(38,2)) AS diff,
       l.v IS NOT DISTINCT FROM r.v AS matches
FROM l FULL OUTER JOIN r
  ON l.measure = r.measure AND l.report_date IS NOT DISTINCT FROM r.report_date
 AND l.business_unit_l1 IS NOT DISTINCT FROM r.business_unit_l1
