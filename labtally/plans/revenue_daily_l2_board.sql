-- Board revenue per invoice date and unit: non-blank L1, any L2.
SELECT report_date, business_unit_l1, business_unit_l2,
       CAST(sum(line_revenue) AS DECIMAL(28,2)) AS revenue
FROM invoice_lines
WHERE report_date >= DATE '2024-04-01'
  AND trim(business_unit_l1, ' ') <> ''
GROUP BY report_date, business_unit_l1, business_unit_l2
