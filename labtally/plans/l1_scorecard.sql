-- May 2026 revenue, on-time ratio and turnaround per top-level unit.
WITH parts AS (
  SELECT report_date, business_unit_l1, revenue FROM ({{revenue_daily_l1}})
  UNION ALL BY NAME
  SELECT report_date, business_unit_l1, shipped_case_count, on_time_case_count FROM ({{otd_daily_l1}})
  UNION ALL BY NAME
  SELECT report_date, business_unit_l1, case_count, avg_tat_business_days FROM ({{tat_daily_l1}})
)
SELECT business_unit_l1,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(on_time_case_count) AS DOUBLE) / nullif(sum(shipped_case_count), 0) AS otd,
       sum(avg_tat_business_days * case_count) / nullif(sum(case_count), 0) AS tat
FROM parts
WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'
GROUP BY 1
