-- May 2026 board shipped cases per tab (University kept).
WITH p AS (
  SELECT * FROM ({{otd_daily_board}})
  WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31' AND business_unit_l2 IS NOT NULL AND business_unit_l2 <> ''
),
own AS (SELECT coalesce(t.tab, 'other') AS tab, p.shipped_case_count
        FROM p LEFT JOIN tabs t ON t.business_unit_l2 = p.business_unit_l2)
SELECT tab, shipped_case_count FROM own
UNION ALL SELECT 'all', shipped_case_count FROM own
