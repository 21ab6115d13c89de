-- Mean turnaround per tab for May 2026: summed TAT over summed case counts.
WITH daily AS ({{tat_daily_ops}}),
in_period AS (
  SELECT * FROM daily
  WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'
    AND business_unit_l2 IS NOT NULL AND business_unit_l2 <> ''
),
own AS (
  SELECT coalesce(t.tab, 'other') AS tab, p.tat_sum, p.case_count
  FROM in_period p LEFT JOIN tabs t ON t.business_unit_l2 = p.business_unit_l2
),
assigned AS (
  SELECT * FROM own
  UNION ALL
  SELECT 'all' AS tab, p.tat_sum, p.case_count FROM own p
),
sums AS (
  SELECT tab, CAST(sum(tat_sum) AS BIGINT) AS tat_sum, CAST(sum(case_count) AS BIGINT) AS case_count
  FROM assigned GROUP BY tab
)
SELECT t.tab_order, t.tab, s.tat_sum, s.case_count,
       CAST(s.tat_sum AS DOUBLE) / nullif(s.case_count, 0) AS tat
FROM tabs t LEFT JOIN sums s ON s.tab = t.tab
ORDER BY t.tab_order
