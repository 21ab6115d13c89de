-- Units with operations revenue but no row in the board on-time table, over all dates.
SELECT r.business_unit_l2, CAST(sum(r.revenue) AS DECIMAL(28,2)) AS revenue,
       min(r.report_date) AS first_date, max(r.report_date) AS last_date
FROM ({{revenue_daily_ops}}) r
WHERE r.business_unit_l2 NOT IN (SELECT business_unit_l2 FROM ({{otd_daily_board}}) WHERE business_unit_l2 IS NOT NULL)
GROUP BY 1
