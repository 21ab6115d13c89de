-- Case health per day and unit for the whole lab; a case counts once whatever its modes.
SELECT report_date, business_unit_l1, business_unit_l2,
       count(DISTINCT case_number) AS shipped_case_count,
       count(DISTINCT case_number) FILTER (WHERE is_on_time_delivery) AS on_time_case_count,
       count(DISTINCT case_number) FILTER (WHERE is_remake) AS remake_case_count,
       count(DISTINCT case_number) FILTER (WHERE is_remake AND remake_fault = 'Lab Fault') AS lab_fault_remake_count,
       avg(tat_business_days) AS avg_tat_business_days
FROM shipped_cases
WHERE report_date >= DATE '2024-04-01' AND trim(business_unit_l1, ' ') <> ''
GROUP BY ALL
