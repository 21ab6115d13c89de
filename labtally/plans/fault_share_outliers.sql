-- Control limits per quarter and unit for the share of remakes tagged lab fault.
WITH sums AS (
  SELECT CAST(date_trunc('quarter', report_date) AS DATE) AS quarter_start, trim(business_unit_l2, ' ') AS business_unit_l2,
         CAST(sum(remake_case_count) AS BIGINT) AS n, CAST(sum(lab_fault_remake_count) AS BIGINT) AS faults
  FROM ({{remake_daily_ops}}) GROUP BY ALL HAVING sum(remake_case_count) > 0
),
lab AS (SELECT CAST(sum(faults) AS DOUBLE) / sum(n) AS p FROM sums),
shares AS (SELECT *, CAST(faults AS DOUBLE) / n AS share, p * (1 - p) / n AS v FROM sums, lab),
spread AS (SELECT greatest(1, median((share - p) ^ 2 / nullif(v, 0)) / 0.4549) AS s FROM shares),
limits AS (SELECT *, greatest(p - 3 * sqrt(s * v), 0) AS low, least(p + 3 * sqrt(s * v), 1) AS high FROM shares, spread)
SELECT quarter_start, business_unit_l2, n AS remake_case_count, faults AS lab_fault_remake_count, share AS fault_share, p AS expected_share,
       low AS lower_limit, high AS upper_limit, share < low OR share > high AS is_odd
FROM limits
