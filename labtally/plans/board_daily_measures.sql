-- Board daily tables stacked: report_date, L2 and the nine summed measures.
SELECT report_date, business_unit_l2, revenue FROM ({{revenue_daily_l2_board}})
UNION ALL BY NAME
SELECT report_date, business_unit_l2, bookings FROM ({{bookings_daily_l2}})
UNION ALL BY NAME
SELECT report_date, business_unit_l2, shipped_case_count AS otd_shipped,
       on_time_case_count AS on_time FROM ({{otd_daily_board}})
UNION ALL BY NAME
SELECT report_date, business_unit_l2, case_count AS tat_cases, tat_sum FROM ({{tat_daily_board}})
UNION ALL BY NAME
SELECT report_date, business_unit_l2, shipped_case_count AS remake_shipped,
       remake_case_count AS remakes, lab_fault_remake_count AS lab_fault FROM ({{remake_daily_board}})
