-- May 2026 share of remakes tagged lab fault per L2 (operations table).
SELECT business_unit_l2, CAST(sum(remake_case_count) AS BIGINT) AS remake_case_count,
       CAST(sum(lab_fault_remake_count) AS BIGINT) AS lab_fault_remake_count,
       CAST(sum(lab_fault_remake_count) AS DOUBLE) / nullif(sum(remake_case_count), 0) AS fault_share
FROM ({{remake_daily_ops}}) WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31' GROUP BY 1
