-- Order lines by how they were billed, and invoice lines without an order, per month and unit.
WITH orders AS (SELECT DISTINCT ON (line_item_id) * FROM line_items),
billing AS (SELECT DISTINCT ON (line_id) * FROM invoice_lines),
billed AS (SELECT line_item_id, sum(coalesce(line_revenue, 0)) AS billed FROM billing GROUP BY 1),
followed AS (
  SELECT o.received_date, trim(p.business_unit_l2, ' ') AS unit, coalesce(o.price_net, 0) AS booked, b.billed
  FROM orders o LEFT JOIN billed b ON b.line_item_id = o.line_item_id
  LEFT JOIN products p ON p.product_id = trim(o.product_number, ' ') AND trim(p.business_unit_l2, ' ') <> ''
),
all_lines AS (
  SELECT received_date, unit, booked, coalesce(billed, 0) AS billed,
         CASE WHEN billed IS NULL THEN 'unbilled' WHEN billed = booked THEN 'equal'
              WHEN billed < booked THEN 'under' ELSE 'over' END AS status
  FROM followed
  UNION ALL
  SELECT received_date, nullif(trim(business_unit_l2, ' '), ''), 0, coalesce(line_revenue, 0), 'no_order'
  FROM billing b WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.line_item_id = b.line_item_id)
)
SELECT CAST(date_trunc('month', received_date) AS DATE) AS report_month, unit AS business_unit_l2, status,
       count(*) AS line_count, CAST(sum(booked) AS DECIMAL(28, 2)) AS booked, CAST(sum(billed) AS DECIMAL(28, 2)) AS billed
FROM all_lines GROUP BY 1, 2, 3
