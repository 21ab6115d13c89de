-- May 2026 board against operations revenue per L2, with the gap and its share.
WITH b AS (SELECT business_unit_l2, CAST(sum(revenue) AS DECIMAL(28,2)) AS board_revenue
           FROM ({{revenue_daily_l2_board}}) WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31' GROUP BY 1),
o AS (SELECT business_unit_l2, CAST(sum(revenue) AS DECIMAL(28,2)) AS ops_revenue
      FROM ({{revenue_daily_ops}}) WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31' GROUP BY 1),
j AS (
  SELECT coalesce(b.business_unit_l2, o.business_unit_l2) AS business_unit_l2,
         b.board_revenue, o.ops_revenue,
         CAST(coalesce(b.board_revenue, 0) - coalesce(o.ops_revenue, 0) AS DECIMAL(38,2)) AS diff
  FROM b FULL OUTER JOIN o ON b.business_unit_l2 IS NOT DISTINCT FROM o.business_unit_l2
)
SELECT business_unit_l2, board_revenue, ops_revenue, diff,
       CAST(diff AS DOUBLE) / nullif(CAST(board_revenue AS DOUBLE), 0) AS diff_pct,
       diff = 0 AS matches
FROM j
