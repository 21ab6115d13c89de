-- Case health per day, unit and analog/digital mode; two-mode cases count under both.
WITH modes AS (SELECT DISTINCT case_number, analog_digital FROM cases)
SELECT s.report_date, s.business_unit_l1, s.business_unit_l2, m.analog_digital,
       CAST(count(DISTINCT s.case_number) AS BIGINT) AS shipped_case_count,
       CAST(count(DISTINCT s.case_number) FILTER (WHERE s.is_on_time_delivery) AS BIGINT) AS on_time_case_count,
       CAST(count(DISTINCT s.case_number) FILTER (WHERE s.is_remake) AS BIGINT) AS remake_case_count,
       CAST(count(DISTINCT s.case_number)
            FILTER (WHERE s.is_remake AND s.remake_fault = 'Lab Fault') AS BIGINT) AS lab_fault_remake_count,
       avg(s.tat_business_days) AS avg_tat_business_days
FROM shipped_cases s
LEFT JOIN modes m ON m.case_number = s.case_number
WHERE s.report_date >= DATE '2024-04-01'
  AND trim(s.business_unit_l1, ' ') <> ''
GROUP BY 1, 2, 3, 4
