-- Distinct shipped and on-time cases per day and top-level unit, University kept.
SELECT report_date, business_unit_l1,
       CAST(count(DISTINCT case_number) AS BIGINT) AS shipped_case_count,
       CAST(count(DISTINCT case_number) FILTER (WHERE is_on_time_delivery) AS BIGINT) AS on_time_case_count
FROM shipped_cases
WHERE report_date >= DATE '2024-04-01' AND trim(business_unit_l1, ' ') <> ''
GROUP BY 1, 2
