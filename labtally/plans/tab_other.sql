-- Board revenue rows of units that no named tab owns.
SELECT * FROM ({{revenue_daily_l2_board}}) d
WHERE d.business_unit_l2 IS NOT NULL AND d.business_unit_l2 <> ''
  AND NOT EXISTS (SELECT 1 FROM tabs t WHERE t.business_unit_l2 = d.business_unit_l2)
