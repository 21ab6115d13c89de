-- Working-day flag and previous business day for every date of 2024 to 2026.
WITH days AS (
  SELECT CAST(d AS DATE) AS calendar_date
  FROM generate_series(DATE '2023-12-01', DATE '2026-12-31', INTERVAL 1 DAY) g(d)
),
flagged AS (
  SELECT calendar_date,
         dayofweek(calendar_date) NOT IN (0, 6)
           AND calendar_date NOT IN (SELECT holiday_date FROM holidays) AS is_business_day
  FROM days
)
SELECT calendar_date, is_business_day,
       max(CASE WHEN is_business_day THEN calendar_date END)
         OVER (ORDER BY calendar_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_business_day
FROM flagged
QUALIFY calendar_date >= DATE '2024-01-01'
