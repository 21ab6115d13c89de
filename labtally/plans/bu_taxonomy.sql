-- Observed trimmed (L1, L2) pairs, their use per source, and the parents of each L2.
WITH used AS (
  SELECT trim(business_unit_l1, ' ') AS l1, trim(business_unit_l2, ' ') AS l2, 'p' AS src FROM products
  UNION ALL SELECT trim(business_unit_l1, ' '), trim(business_unit_l2, ' '), 's' FROM shipped_cases
  UNION ALL SELECT trim(business_unit_l1, ' '), trim(business_unit_l2, ' '), 'i' FROM invoice_lines
),
pairs AS (
  SELECT l1 AS business_unit_l1, l2 AS business_unit_l2,
         CAST(count(*) FILTER (WHERE src = 'p') AS BIGINT) AS product_count,
         CAST(count(*) FILTER (WHERE src = 's') AS BIGINT) AS shipped_row_count,
         CAST(count(*) FILTER (WHERE src = 'i') AS BIGINT) AS invoice_row_count
  FROM used WHERE l1 <> '' AND l2 <> '' GROUP BY 1, 2
)
SELECT *, CAST(count(*) OVER (PARTITION BY business_unit_l2) AS BIGINT) AS l1_count FROM pairs
