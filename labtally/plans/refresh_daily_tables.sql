-- Rows per daily table and calendar month from April 2024 to June 2026.
SELECT 'otd_daily_ops' AS daily_table, CAST(date_trunc('month', report_date) AS DATE) AS report_month,
       CAST(count(*) AS BIGINT) AS row_count
FROM ({{otd_daily_ops}})
WHERE report_date BETWEEN DATE '2024-04-01' AND DATE '2026-06-30'
GROUP BY 1, 2
UNION ALL
SELECT 'tat_daily_ops' AS daily_table, CAST(date_trunc('month', report_date) AS DATE) AS report_month,
       CAST(count(*) AS BIGINT) AS row_count
FROM ({{tat_daily_ops}})
WHERE report_date BETWEEN DATE '2024-04-01' AND DATE '2026-06-30'
GROUP BY 1, 2
UNION ALL
SELECT 'remake_daily_ops' AS daily_table, CAST(date_trunc('month', report_date) AS DATE) AS report_month,
       CAST(count(*) AS BIGINT) AS row_count
FROM ({{remake_daily_ops}})
WHERE report_date BETWEEN DATE '2024-04-01' AND DATE '2026-06-30'
GROUP BY 1, 2
UNION ALL
SELECT 'revenue_daily_ops' AS daily_table, CAST(date_trunc('month', report_date) AS DATE) AS report_month,
       CAST(count(*) AS BIGINT) AS row_count
FROM ({{revenue_daily_ops}})
WHERE report_date BETWEEN DATE '2024-04-01' AND DATE '2026-06-30'
GROUP BY 1, 2
UNION ALL
SELECT 'bookings_daily_l2' AS daily_table, CAST(date_trunc('month', report_date) AS DATE) AS report_month,
       CAST(count(*) AS BIGINT) AS row_count
FROM ({{bookings_daily_l2}})
WHERE report_date BETWEEN DATE '2024-04-01' AND DATE '2026-06-30'
GROUP BY 1, 2
UNION ALL
SELECT 'otd_daily_board' AS daily_table, CAST(date_trunc('month', report_date) AS DATE) AS report_month,
       CAST(count(*) AS BIGINT) AS row_count
FROM ({{otd_daily_board}})
WHERE report_date BETWEEN DATE '2024-04-01' AND DATE '2026-06-30'
GROUP BY 1, 2
UNION ALL
SELECT 'tat_daily_board' AS daily_table, CAST(date_trunc('month', report_date) AS DATE) AS report_month,
       CAST(count(*) AS BIGINT) AS row_count
FROM ({{tat_daily_board}})
WHERE report_date BETWEEN DATE '2024-04-01' AND DATE '2026-06-30'
GROUP BY 1, 2
UNION ALL
SELECT 'remake_daily_board' AS daily_table, CAST(date_trunc('month', report_date) AS DATE) AS report_month,
       CAST(count(*) AS BIGINT) AS row_count
FROM ({{remake_daily_board}})
WHERE report_date BETWEEN DATE '2024-04-01' AND DATE '2026-06-30'
GROUP BY 1, 2
UNION ALL
SELECT 'revenue_daily_l2_board' AS daily_table, CAST(date_trunc('month', report_date) AS DATE) AS report_month,
       CAST(count(*) AS BIGINT) AS row_count
FROM ({{revenue_daily_l2_board}})
WHERE report_date BETWEEN DATE '2024-04-01' AND DATE '2026-06-30'
GROUP BY 1, 2
UNION ALL
SELECT 'health_by_mode' AS daily_table, CAST(date_trunc('month', report_date) AS DATE) AS report_month,
       CAST(count(*) AS BIGINT) AS row_count
FROM ({{health_by_mode}})
WHERE report_date BETWEEN DATE '2024-04-01' AND DATE '2026-06-30'
GROUP BY 1, 2
UNION ALL
SELECT 'revenue_by_mode' AS daily_table, CAST(date_trunc('month', report_date) AS DATE) AS report_month,
       CAST(count(*) AS BIGINT) AS row_count
FROM ({{revenue_by_mode}})
WHERE report_date BETWEEN DATE '2024-04-01' AND DATE '2026-06-30'
GROUP BY 1, 2
UNION ALL
SELECT 'bookings_by_mode' AS daily_table, CAST(date_trunc('month', report_date) AS DATE) AS report_month,
       CAST(count(*) AS BIGINT) AS row_count
FROM ({{bookings_by_mode}})
WHERE report_date BETWEEN DATE '2024-04-01' AND DATE '2026-06-30'
GROUP BY 1, 2
