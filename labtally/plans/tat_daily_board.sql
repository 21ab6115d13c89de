-- Turnaround sum over rows and distinct cases per day and unit, University accounts kept.
SELECT report_date, business_unit_l1, business_unit_l2,
       CAST(count(DISTINCT case_number) AS BIGINT) AS case_count,
       CAST(sum(tat_business_days) AS BIGINT) AS tat_sum
FROM shipped_cases s
WHERE s.report_date >= DATE '2024-04-01'
  AND s.tat_business_days IS NOT NULL
  AND trim(s.business_unit_l2, ' ') <> ''
GROUP BY report_date, business_unit_l1, business_unit_l2
