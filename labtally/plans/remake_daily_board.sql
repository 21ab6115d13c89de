-- Distinct shipped, remade and lab-fault remade cases per day and unit, University accounts kept.
SELECT report_date, business_unit_l1, business_unit_l2,
       CAST(count(DISTINCT case_number) AS BIGINT) AS shipped_case_count,
       CAST(count(DISTINCT case_number) FILTER (WHERE is_remake) AS BIGINT) AS remake_case_count,
       CAST(count(DISTINCT case_number)
            FILTER (WHERE is_remake AND lower(remake_fault) LIKE '%lab%') AS BIGINT) AS lab_fault_remake_count
FROM shipped_cases s
WHERE s.report_date >= DATE '2024-04-01'
  AND trim(s.business_unit_l2, ' ') <> ''
GROUP BY report_date, business_unit_l1, business_unit_l2
