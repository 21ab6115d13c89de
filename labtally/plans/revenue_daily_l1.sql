-- Revenue per invoice date and top-level unit.
SELECT report_date, business_unit_l1, CAST(sum(line_revenue) AS DECIMAL(28,2)) AS revenue
FROM invoice_lines
WHERE report_date >= DATE '2024-04-01' AND trim(business_unit_l1, ' ') <> ''
GROUP BY 1, 2
