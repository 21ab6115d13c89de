-- May 2026 operations revenue of each tab split by member L2.
WITH in_period AS (
  SELECT * FROM ({{revenue_daily_ops}})
  WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'
    AND business_unit_l2 IS NOT NULL AND business_unit_l2 <> ''
),
own AS (
  SELECT coalesce(t.tab, 'other') AS tab, p.business_unit_l2, p.revenue
  FROM in_period p LEFT JOIN tabs t ON t.business_unit_l2 = p.business_unit_l2
),
assigned AS (SELECT * FROM own UNION ALL SELECT 'all', business_unit_l2, revenue FROM own)
SELECT t.tab_order, a.tab, a.business_unit_l2, CAST(sum(a.revenue) AS DECIMAL(28,2)) AS revenue
FROM assigned a JOIN tabs t ON t.tab = a.tab
GROUP BY 1, 2, 3
ORDER BY 1, 3
