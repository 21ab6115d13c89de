-- Rows, columns and NULL first-column values of each raw table.
SELECT 'shipped_cases' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(11 AS INTEGER) AS column_count,
       CAST(count(*) FILTER (WHERE report_date IS NULL) AS BIGINT) AS null_key_count FROM shipped_cases
UNION ALL
SELECT 'invoice_lines' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(11 AS INTEGER) AS column_count,
       CAST(count(*) FILTER (WHERE line_id IS NULL) AS BIGINT) AS null_key_count FROM invoice_lines
UNION ALL
SELECT 'line_items' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(8 AS INTEGER) AS column_count,
       CAST(count(*) FILTER (WHERE line_item_id IS NULL) AS BIGINT) AS null_key_count FROM line_items
UNION ALL
SELECT 'cases' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(5 AS INTEGER) AS column_count,
       CAST(count(*) FILTER (WHERE case_number IS NULL) AS BIGINT) AS null_key_count FROM cases
UNION ALL
SELECT 'accounts' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(4 AS INTEGER) AS column_count,
       CAST(count(*) FILTER (WHERE account_number IS NULL) AS BIGINT) AS null_key_count FROM accounts
UNION ALL
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS INTEGER) AS column_count,
       CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_key_count FROM products
UNION ALL
SELECT 'tabs' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(4 AS INTEGER) AS column_count,
       CAST(count(*) FILTER (WHERE tab_order IS NULL) AS BIGINT) AS null_key_count FROM tabs
UNION ALL
SELECT 'targets' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(4 AS INTEGER) AS column_count,
       CAST(count(*) FILTER (WHERE tab IS NULL) AS BIGINT) AS null_key_count FROM targets
UNION ALL
SELECT 'holidays' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(2 AS INTEGER) AS column_count,
       CAST(count(*) FILTER (WHERE holiday_date IS NULL) AS BIGINT) AS null_key_count FROM holidays
