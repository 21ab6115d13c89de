-- Rows per report month since the floor, those that arrived after the month closed, and the last arrival.
SELECT CAST(date_trunc('month', report_date) AS DATE) AS report_month,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) > last_day(report_date)) AS BIGINT) AS late_row_count,
       max(loaded_at) AS last_loaded_at
FROM shipped_cases WHERE report_date >= DATE '2024-04-01'
GROUP BY 1 ORDER BY 1
