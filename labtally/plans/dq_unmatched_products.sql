-- Order-line product numbers since the floor that match no product after trimming.
SELECT li.product_number, CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(coalesce(li.price_net, 0)) AS DECIMAL(28,2)) AS price_total,
       coalesce(lower(trim(li.product_number, ' ')) IN (SELECT lower(product_id) FROM products), false)
         AS trimmed_lower_match
FROM line_items li
WHERE li.received_date >= DATE '2024-04-01'
  AND NOT coalesce(trim(li.product_number, ' ') IN (SELECT product_id FROM products), false)
GROUP BY 1
