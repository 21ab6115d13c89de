-- Product-native bookings per received date and the product's trimmed units.
SELECT li.received_date AS report_date,
       trim(p.business_unit_l1, ' ') AS business_unit_l1,
       trim(p.business_unit_l2, ' ') AS business_unit_l2,
       CAST(sum(coalesce(li.price_net, 0)) AS DECIMAL(28,2)) AS bookings
FROM line_items li
JOIN products p ON p.product_id = trim(li.product_number, ' ')
WHERE li.received_date >= DATE '2024-04-01'
  AND trim(p.business_unit_l2, ' ') <> ''
GROUP BY 1, 2, 3
