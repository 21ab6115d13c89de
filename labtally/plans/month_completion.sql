-- Known and expected amounts per tab of the months that ended up to 179 days before each day asked about.
WITH amounts AS (
  SELECT 'revenue' AS metric, business_unit_l2, last_day(report_date) AS month_end, CAST(loaded_at AS DATE) AS arrived_on, line_revenue AS amount
  FROM invoice_lines WHERE report_date >= DATE '2024-04-01' AND trim(business_unit_l2, ' ') <> ''
  UNION ALL
  SELECT 'bookings', trim(p.business_unit_l2, ' '), last_day(received_date), CAST(created_at AS DATE), coalesce(price_net, 0)
  FROM line_items i JOIN products p ON p.product_id = trim(i.product_number, ' ')
  WHERE received_date >= DATE '2024-04-01' AND trim(p.business_unit_l2, ' ') <> ''
),
own AS (SELECT a.*, coalesce(t.tab, 'other') AS tab FROM amounts a LEFT JOIN tabs t ON t.business_unit_l2 = a.business_unit_l2),
tagged AS (SELECT * FROM own UNION ALL SELECT * REPLACE ('all' AS tab) FROM own),
days AS (
  SELECT last_day(CAST(d AS DATE)) AS as_of FROM generate_series(DATE '2025-04-01', DATE '2026-05-01', INTERVAL 1 MONTH) s(d)
  UNION ALL SELECT DATE '2026-06-09'
),
months AS (SELECT last_day(CAST(d AS DATE)) AS month_end FROM generate_series(DATE '2024-04-01', DATE '2026-06-01', INTERVAL 1 MONTH) s(d)),
asked AS (SELECT as_of, month_end, as_of - month_end AS age FROM days, months WHERE as_of - month_end BETWEEN 0 AND 179),
shares AS (
  SELECT metric, as_of, age, CAST(sum(amount) FILTER (arrived_on <= t.month_end + CAST(age AS INTEGER)) AS DOUBLE)
         / nullif(CAST(sum(amount) FILTER (arrived_on <= as_of) AS DOUBLE), 0) AS completeness
  FROM (SELECT DISTINCT as_of, age FROM asked) a JOIN tagged t ON t.tab = 'all' AND t.month_end + 180 <= a.as_of
  GROUP BY ALL
),
known AS (
  SELECT metric, tab, as_of, a.month_end, sum(amount) FILTER (arrived_on <= as_of) AS arrived, sum(amount) AS latest
  FROM asked a JOIN tagged t ON t.month_end = a.month_end GROUP BY ALL
)
SELECT a.as_of, m.metric, t.tab, CAST(date_trunc('month', a.month_end) AS DATE) AS report_month, CAST(k.arrived AS DECIMAL(28,2)) AS arrived,
       s.completeness, CAST(k.arrived AS DOUBLE) / nullif(s.completeness, 0) AS expected_final, CAST(k.latest AS DECIMAL(28,2)) AS latest
FROM asked a CROSS JOIN (VALUES ('revenue'), ('bookings')) m(metric) CROSS JOIN tabs t
LEFT JOIN known k ON k.metric = m.metric AND k.tab = t.tab AND k.as_of = a.as_of AND k.month_end = a.month_end
LEFT JOIN shares s ON s.metric = m.metric AND s.as_of = a.as_of AND s.age = a.age
