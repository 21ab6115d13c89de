-- Repeated rows per raw table, the arrival time left out of the comparison.
SELECT 'shipped_cases' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM shipped_cases)) AS BIGINT) AS distinct_row_count,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM shipped_cases)) AS BIGINT) AS repeated_row_count,
       CAST((SELECT count(*) FROM (SELECT report_date FROM shipped_cases WHERE report_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS repeated_key_count
FROM shipped_cases
UNION ALL
SELECT 'invoice_lines', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM invoice_lines)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM invoice_lines)),
       (SELECT count(*) FROM (SELECT line_id FROM invoice_lines WHERE line_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
FROM invoice_lines
UNION ALL
SELECT 'line_items', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (created_at) FROM line_items)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (created_at) FROM line_items)),
       (SELECT count(*) FROM (SELECT line_item_id FROM line_items WHERE line_item_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
FROM line_items
UNION ALL
SELECT 'cases', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (created_at) FROM cases)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (created_at) FROM cases)),
       (SELECT count(*) FROM (SELECT case_number FROM cases WHERE case_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
FROM cases
UNION ALL
SELECT 'accounts', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (created_at) FROM accounts)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (created_at) FROM accounts)),
       (SELECT count(*) FROM (SELECT account_number FROM accounts WHERE account_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
FROM accounts
