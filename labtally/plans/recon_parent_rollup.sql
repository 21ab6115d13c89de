-- May 2026 board on-time ratio of each unit against its parent top-level unit.
WITH own AS (
  SELECT business_unit_l1, business_unit_l2, CAST(sum(shipped_case_count) AS BIGINT) AS own_shipped,
         CAST(sum(on_time_case_count) AS BIGINT) AS own_on_time
  FROM ({{otd_daily_board}}) WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31' GROUP BY 1, 2
),
par AS (
  SELECT *, CAST(sum(own_shipped) OVER (PARTITION BY business_unit_l1) AS BIGINT) AS parent_shipped,
         CAST(sum(own_on_time) OVER (PARTITION BY business_unit_l1) AS BIGINT) AS parent_on_time
  FROM own
)
SELECT business_unit_l1, business_unit_l2, own_shipped, own_on_time, parent_shipped, parent_on_time,
       CAST(own_on_time AS DOUBLE) / nullif(own_shipped, 0) AS own_otd,
       CAST(parent_on_time AS DOUBLE) / nullif(parent_shipped, 0) AS parent_otd,
       CAST(own_on_time AS DOUBLE) / nullif(own_shipped, 0)
         - CAST(parent_on_time AS DOUBLE) / nullif(parent_shipped, 0) AS diff
FROM par
