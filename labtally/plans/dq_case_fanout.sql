-- Case numbers with several master rows or several modes.
SELECT case_number, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT analog_digital) AS BIGINT) AS mode_count,
       bool_or(analog_digital IS NULL) AS has_null_mode
FROM cases GROUP BY 1
HAVING count(*) > 1 OR count(DISTINCT analog_digital) > 1
