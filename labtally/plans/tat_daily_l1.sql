-- Distinct cases and row-level mean turnaround per day and top-level unit.
SELECT report_date, business_unit_l1,
       CAST(count(DISTINCT case_number) AS BIGINT) AS case_count,
       avg(tat_business_days) AS avg_tat_business_days
FROM shipped_cases
WHERE report_date >= DATE '2024-04-01' AND trim(business_unit_l1, ' ') <> ''
  AND tat_business_days IS NOT NULL
GROUP BY 1, 2
