-- Product-native bookings per tab for May 2026.
WITH daily AS ({{bookings_daily_l2}}),
in_period AS (
  SELECT * FROM daily
  WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'
    AND business_unit_l2 IS NOT NULL AND business_unit_l2 <> ''
),
own AS (
  SELECT coalesce(t.tab, 'other') AS tab, p.bookings
  FROM in_period p LEFT JOIN tabs t ON t.business_unit_l2 = p.business_unit_l2
),
assigned AS (
  SELECT * FROM own
  UNION ALL
  SELECT 'all' AS tab, p.bookings FROM own p
),
sums AS (
  SELECT tab, CAST(sum(bookings) AS DECIMAL(28,2)) AS bookings
  FROM assigned GROUP BY tab
)
SELECT t.tab_order, t.tab, s.bookings
FROM tabs t LEFT JOIN sums s ON s.tab = t.tab
ORDER BY t.tab_order
