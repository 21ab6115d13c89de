-- Rows and date span of each published daily table over its whole history.
SELECT 'otd_daily_ops' AS view_name, CAST(count(*) AS BIGINT) AS row_count, min(report_date) AS min_date,
       max(report_date) AS max_date FROM ({{otd_daily_ops}})
UNION ALL
SELECT 'tat_daily_ops' AS view_name, CAST(count(*) AS BIGINT) AS row_count, min(report_date) AS min_date,
       max(report_date) AS max_date FROM ({{tat_daily_ops}})
UNION ALL
SELECT 'remake_daily_ops' AS view_name, CAST(count(*) AS BIGINT) AS row_count, min(report_date) AS min_date,
       max(report_date) AS max_date FROM ({{remake_daily_ops}})
UNION ALL
SELECT 'revenue_daily_ops' AS view_name, CAST(count(*) AS BIGINT) AS row_count, min(report_date) AS min_date,
       max(report_date) AS max_date FROM ({{revenue_daily_ops}})
UNION ALL
SELECT 'bookings_daily_l2' AS view_name, CAST(count(*) AS BIGINT) AS row_count, min(report_date) AS min_date,
       max(report_date) AS max_date FROM ({{bookings_daily_l2}})
UNION ALL
SELECT 'otd_daily_board' AS view_name, CAST(count(*) AS BIGINT) AS row_count, min(report_date) AS min_date,
       max(report_date) AS max_date FROM ({{otd_daily_board}})
UNION ALL
SELECT 'tat_daily_board' AS view_name, CAST(count(*) AS BIGINT) AS row_count, min(report_date) AS min_date,
       max(report_date) AS max_date FROM ({{tat_daily_board}})
UNION ALL
SELECT 'remake_daily_board' AS view_name, CAST(count(*) AS BIGINT) AS row_count, min(report_date) AS min_date,
       max(report_date) AS max_date FROM ({{remake_daily_board}})
UNION ALL
SELECT 'revenue_daily_l2_board' AS view_name, CAST(count(*) AS BIGINT) AS row_count, min(report_date) AS min_date,
       max(report_date) AS max_date FROM ({{revenue_daily_l2_board}})
UNION ALL
SELECT 'health_by_mode' AS view_name, CAST(count(*) AS BIGINT) AS row_count, min(report_date) AS min_date,
       max(report_date) AS max_date FROM ({{health_by_mode}})
UNION ALL
SELECT 'revenue_by_mode' AS view_name, CAST(count(*) AS BIGINT) AS row_count, min(report_date) AS min_date,
       max(report_date) AS max_date FROM ({{revenue_by_mode}})
UNION ALL
SELECT 'bookings_by_mode' AS view_name, CAST(count(*) AS BIGINT) AS row_count, min(report_date) AS min_date,
       max(report_date) AS max_date FROM ({{bookings_by_mode}})
