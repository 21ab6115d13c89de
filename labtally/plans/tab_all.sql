-- Board revenue rows of the whole-lab tab: L2 neither NULL nor ''.
SELECT * FROM ({{revenue_daily_l2_board}}) d
WHERE d.business_unit_l2 IS NOT NULL AND d.business_unit_l2 <> ''
