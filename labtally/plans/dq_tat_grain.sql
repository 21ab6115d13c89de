-- Cases with more than one turnaround row, over all dates.
SELECT case_number, CAST(count(*) AS BIGINT) AS tat_rows,
       CAST(count(DISTINCT tat_business_days) AS BIGINT) AS tat_values,
       min(tat_business_days) AS min_tat, max(tat_business_days) AS max_tat,
       CAST(count(DISTINCT report_date) AS BIGINT) AS day_count
FROM shipped_cases
WHERE tat_business_days IS NOT NULL AND case_number IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
