-- Invoice-line bookings per received date, billed unit and mode; two-mode cases count under both.
WITH modes AS (SELECT DISTINCT case_number, analog_digital FROM cases)
SELECT i.received_date AS report_date, i.business_unit_l1, i.business_unit_l2, m.analog_digital,
       CAST(sum(i.line_revenue) AS DECIMAL(28,2)) AS bookings
FROM invoice_lines i
LEFT JOIN modes m ON m.case_number = i.case_number
WHERE i.received_date >= DATE '2024-04-01'
  AND trim(i.business_unit_l1, ' ') <> ''
GROUP BY 1, 2, 3, 4
