-- May 2026 turnaround per top-level unit from daily means weighted by case counts.
SELECT business_unit_l1, CAST(sum(case_count) AS BIGINT) AS case_count,
       sum(avg_tat_business_days * case_count) / nullif(sum(case_count), 0) AS tat
FROM ({{tat_daily_l1}})
WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'
GROUP BY 1
