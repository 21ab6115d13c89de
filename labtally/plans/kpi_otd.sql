-- On-time ratio per tab for May 2026: summed on-time over summed shipped cases.
WITH daily AS ({{otd_daily_ops}}),
in_period AS (
  SELECT * FROM daily
  WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'
    AND business_unit_l2 IS NOT NULL AND business_unit_l2 <> ''
),
own AS (
  SELECT coalesce(t.tab, 'other') AS tab, p.on_time_case_count, p.shipped_case_count
  FROM in_period p LEFT JOIN tabs t ON t.business_unit_l2 = p.business_unit_l2
),
assigned AS (
  SELECT * FROM own
  UNION ALL
  SELECT 'all' AS tab, p.on_time_case_count, p.shipped_case_count FROM own p
),
sums AS (
  SELECT tab, CAST(sum(on_time_case_count) AS BIGINT) AS on_time_case_count, CAST(sum(shipped_case_count) AS BIGINT) AS shipped_case_count
  FROM assigned GROUP BY tab
)
SELECT t.tab_order, t.tab, s.on_time_case_count, s.shipped_case_count,
       CAST(s.on_time_case_count AS DOUBLE) / nullif(s.shipped_case_count, 0) AS otd
FROM tabs t LEFT JOIN sums s ON s.tab = t.tab
ORDER BY t.tab_order
