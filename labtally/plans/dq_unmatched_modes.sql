-- Shipment and invoice rows whose case number finds no case master row.
WITH f AS (
  SELECT 'shipped_cases' AS table_name, case_number FROM shipped_cases
  UNION ALL SELECT 'invoice_lines', case_number FROM invoice_lines
),
missing AS (
  SELECT * FROM f WHERE case_number IS NOT NULL
    AND case_number NOT IN (SELECT case_number FROM cases)
)
SELECT t.table_name,
       CAST((SELECT count(*) FROM missing m WHERE m.table_name = t.table_name) AS BIGINT) AS unmatched_rows,
       CAST((SELECT count(DISTINCT case_number) FROM missing m WHERE m.table_name = t.table_name) AS BIGINT) AS unmatched_cases,
       CAST((SELECT count(DISTINCT case_number) FROM missing m WHERE m.table_name = t.table_name
             AND trim(case_number, ' ') IN (SELECT trim(case_number, ' ') FROM cases)) AS BIGINT) AS trim_match_cases,
       CAST((SELECT count(*) FROM f WHERE f.table_name = t.table_name AND f.case_number IS NULL) AS BIGINT) AS null_case_rows
FROM (VALUES ('shipped_cases'), ('invoice_lines')) t(table_name)
