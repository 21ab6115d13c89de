-- Quality per tab for May 2026: one minus lab-fault remakes over shipped cases.
WITH daily AS ({{remake_daily_ops}}),
in_period AS (
  SELECT * FROM daily
  WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'
    AND business_unit_l2 IS NOT NULL AND business_unit_l2 <> ''
),
own AS (
  SELECT coalesce(t.tab, 'other') AS tab, p.lab_fault_remake_count, p.shipped_case_count
  FROM in_period p LEFT JOIN tabs t ON t.business_unit_l2 = p.business_unit_l2
),
assigned AS (
  SELECT * FROM own
  UNION ALL
  SELECT 'all' AS tab, p.lab_fault_remake_count, p.shipped_case_count FROM own p
),
sums AS (
  SELECT tab, CAST(sum(lab_fault_remake_count) AS BIGINT) AS lab_fault_remake_count, CAST(sum(shipped_case_count) AS BIGINT) AS shipped_case_count
  FROM assigned GROUP BY tab
)
SELECT t.tab_order, t.tab, s.lab_fault_remake_count, s.shipped_case_count,
       1 - CAST(s.lab_fault_remake_count AS DOUBLE) / nullif(s.shipped_case_count, 0) AS quality
FROM tabs t LEFT JOIN sums s ON s.tab = t.tab
ORDER BY t.tab_order
