-- Operations on-time rows of the Implant tab (exact L2 match).
SELECT d.* FROM ({{otd_daily_ops}}) d
WHERE d.business_unit_l2 IN (SELECT business_unit_l2 FROM tabs WHERE tab = 'implant')
