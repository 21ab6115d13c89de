-- Distinct shipped cases per day and unit, and those on time, University accounts kept.
SELECT report_date, business_unit_l1, business_unit_l2,
       count(DISTINCT case_number) AS shipped_case_count,
       count(DISTINCT case_number) FILTER (WHERE is_on_time_delivery) AS on_time_case_count
FROM shipped_cases
WHERE is_shipped_case AND report_date >= DATE '2024-04-01'
  AND trim(case_number, ' ') <> '' AND trim(business_unit_l2, ' ') <> ''
GROUP BY ALL
