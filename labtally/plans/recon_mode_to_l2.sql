-- May 2026: mode tables summed over mode against the unit tables, per day and unit.
WITH health AS (
  SELECT report_date, business_unit_l1, business_unit_l2,
         sum(shipped_case_count) AS shipped_case_count, sum(remake_case_count) AS remake_case_count
  FROM ({{health_by_mode}}) WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31' GROUP BY 1, 2, 3
),
rev AS (
  SELECT report_date, business_unit_l1, business_unit_l2, sum(revenue) AS revenue
  FROM ({{revenue_by_mode}}) WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31' GROUP BY 1, 2, 3
),
rmk AS (SELECT * FROM ({{remake_daily_board}}) WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'),
brd AS (SELECT * FROM ({{revenue_daily_l2_board}}) WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'),
l AS (
  SELECT 'shipped_case_count' AS measure, report_date, business_unit_l1, business_unit_l2,
         CAST(shipped_case_count AS DECIMAL(38,2)) AS v FROM health
  UNION ALL SELECT 'remake_case_count', report_date, business_unit_l1, business_unit_l2,
         CAST(remake_case_count AS DECIMAL(38,2)) FROM health
  UNION ALL SELECT 'revenue', report_date, business_unit_l1, business_unit_l2,
         CAST(revenue AS DECIMAL(38,2)) FROM rev
),
r AS (
  SELECT 'shipped_case_count' AS measure, report_date, business_unit_l1, business_unit_l2,
         CAST(shipped_case_count AS DECIMAL(38,2)) AS v FROM rmk
  UNION ALL SELECT 'remake_case_count', report_date, business_unit_l1, business_unit_l2,
         CAST(remake_case_count AS DECIMAL(38,2)) FROM rmk
  UNION ALL SELECT 'revenue', report_date, business_unit_l1, business_unit_l2,
         CAST(revenue AS DECIMAL(38,2)) FROM brd
)
SELECT coalesce(l.measure, r.measure) AS measure,
       coalesce(l.report_date, r.report_date) AS report_date,
       coalesce(l.business_unit_l1, r.business_unit_l1) AS business_unit_l1,
       coalesce(l.business_unit_l2, r.business_unit_l2) AS business_unit_l2,
       l.v AS left_value, r.v AS right_value,
       CAST(l.v - r.v AS DECIMAL(38,2)) AS diff,
       l.v IS NOT DISTINCT FROM r.v AS matches
FROM l FULL OUTER JOIN r
  ON l.measure = r.measure AND l.report_date IS NOT DISTINCT FROM r.report_date
 AND l.business_unit_l1 IS NOT DISTINCT FROM r.business_unit_l1
 AND l.business_unit_l2 IS NOT DISTINCT FROM r.business_unit_l2
