-- Operations revenue, distinct invoices, lines and units per invoice date and unit.
SELECT report_date, business_unit_l1, business_unit_l2,
       CAST(sum(line_revenue) AS DECIMAL(28,2)) AS revenue,
       CAST(count(DISTINCT invoice_number) AS BIGINT) AS invoice_count,
       CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(qualifying_units) AS BIGINT) AS qualifying_units
FROM invoice_lines
WHERE report_date >= DATE '2024-04-01'
  AND trim(business_unit_l2, ' ') <> ''
GROUP BY report_date, business_unit_l1, business_unit_l2
