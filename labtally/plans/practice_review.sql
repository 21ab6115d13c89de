-- Revenue, on-time delivery and remakes per practice, for the year to 2026-06-09 and the year before.
WITH practices AS (
  SELECT trim(account_number, ' ') AS practice, account_name,
         row_number() OVER (PARTITION BY trim(account_number, ' ') ORDER BY created_at DESC, account_name) AS place
  FROM accounts WHERE account_number IS NOT NULL
),
owners AS (
  SELECT trim(case_number, ' ') AS case_number, trim(account_number, ' ') AS account_number,
         row_number() OVER (PARTITION BY trim(case_number, ' ') ORDER BY created_at, trim(account_number, ' ')) AS place
  FROM cases
),
years AS (SELECT * FROM (VALUES (true, DATE '2025-06-10', DATE '2026-06-09'), (false, DATE '2024-06-10', DATE '2025-06-09')) y(is_current, first, last)),
shipped AS (
  SELECT p.practice, y.is_current, s.* FROM shipped_cases s JOIN years y ON s.report_date BETWEEN y.first AND y.last
  LEFT JOIN practices p ON p.place = 1 AND p.practice = trim(s.account_id, ' ') WHERE trim(s.business_unit_l2, ' ') <> ''
),
otd_days AS (
  SELECT practice, is_current, count(DISTINCT case_number) AS n, count(DISTINCT case_number) FILTER (is_on_time_delivery) AS on_time
  FROM shipped WHERE is_shipped_case AND trim(case_number, ' ') <> '' GROUP BY practice, is_current, report_date, business_unit_l1, business_unit_l2
),
remake_days AS (
  SELECT practice, is_current, count(DISTINCT case_number) AS n, count(DISTINCT case_number) FILTER (is_remake) AS remakes
  FROM shipped GROUP BY practice, is_current, report_date, business_unit_l1, business_unit_l2
),
parts AS (
  SELECT practice, is_current, n AS shipped, on_time, NULL AS seen, NULL AS remakes, NULL AS revenue FROM otd_days
  UNION ALL SELECT practice, is_current, NULL, NULL, n, remakes, NULL FROM remake_days
  UNION ALL
  SELECT p.practice, y.is_current, NULL, NULL, NULL, NULL, i.line_revenue FROM invoice_lines i JOIN years y ON i.report_date BETWEEN y.first AND y.last
  LEFT JOIN owners o ON o.place = 1 AND o.case_number = trim(i.case_number, ' ') LEFT JOIN practices p ON p.place = 1 AND p.practice = o.account_number
  WHERE trim(i.business_unit_l2, ' ') <> ''
),
sums AS (
  SELECT practice, sum(revenue) FILTER (is_current) AS r1, sum(revenue) FILTER (NOT is_current) AS r2, sum(shipped) FILTER (is_current) AS s1,
         sum(shipped) FILTER (NOT is_current) AS s2, sum(on_time) FILTER (is_current) AS o1, sum(on_time) FILTER (NOT is_current) AS o2,
         sum(seen) FILTER (is_current) AS c1, sum(seen) FILTER (NOT is_current) AS c2, sum(remakes) FILTER (is_current) AS m1, sum(remakes) FILTER (NOT is_current) AS m2
  FROM parts GROUP BY practice
)
SELECT s.practice AS account_number, p.account_name, CAST(r1 AS DECIMAL(28,2)) AS revenue, CAST(r2 AS DECIMAL(28,2)) AS previous_revenue,
       CAST(s1 AS BIGINT) AS shipped_case_count, CAST(s2 AS BIGINT) AS previous_shipped_case_count, CAST(o1 AS DOUBLE) / nullif(s1, 0) AS otd,
       CAST(o2 AS DOUBLE) / nullif(s2, 0) AS previous_otd, CAST(m1 AS DOUBLE) / nullif(c1, 0) AS remake_rate, CAST(m2 AS DOUBLE) / nullif(c2, 0) AS previous_remake_rate
FROM sums s LEFT JOIN practices p ON p.practice = s.practice AND p.place = 1
