-- The three operations ratio tables side by side: one row per key of any of them.
WITH o AS ({{otd_daily_ops}}),
t AS ({{tat_daily_ops}}),
r AS ({{remake_daily_ops}})
SELECT r.report_date, r.business_unit_l1, r.business_unit_l2,
       o.shipped_case_count AS otd_shipped, o.on_time_case_count AS on_time,
       t.case_count AS tat_cases, t.tat_sum,
       r.shipped_case_count AS remake_shipped, r.remake_case_count AS remakes,
       r.lab_fault_remake_count AS lab_fault
FROM r
LEFT JOIN o ON o.report_date = r.report_date AND o.business_unit_l1 IS NOT DISTINCT FROM r.business_unit_l1
           AND o.business_unit_l2 = r.business_unit_l2
LEFT JOIN t ON t.report_date = r.report_date AND t.business_unit_l1 IS NOT DISTINCT FROM r.business_unit_l1
           AND t.business_unit_l2 = r.business_unit_l2
