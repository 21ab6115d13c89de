-- May 2026 per tab: shipped cases and ratios with University kept (board) and left out (ops).
WITH b AS ({{board_scorecard}}),
o AS ({{ops_scorecard}}),
bs AS (SELECT tab, sum(shipped_case_count) AS n FROM ({{kpi_otd_board_cases}}) GROUP BY 1),
os AS (SELECT tab, shipped_case_count AS n FROM ({{kpi_otd}})),
v AS (
  SELECT t.tab_order, t.tab, 0 AS ord, 'shipped_cases' AS measure,
         CAST(bs.n AS DOUBLE) AS board_value, CAST(os.n AS DOUBLE) AS ops_value
  FROM tabs t LEFT JOIN bs ON bs.tab = t.tab LEFT JOIN os ON os.tab = t.tab
  UNION ALL SELECT b.tab_order, b.tab, 1, 'otd', b.otd, o.otd FROM b JOIN o ON o.tab = b.tab
  UNION ALL SELECT b.tab_order, b.tab, 2, 'tat', b.tat, o.tat FROM b JOIN o ON o.tab = b.tab
  UNION ALL SELECT b.tab_order, b.tab, 3, 'quality', b.quality, o.quality FROM b JOIN o ON o.tab = b.tab
)
SELECT tab_order, tab, measure, board_value, ops_value, board_value - ops_value AS diff
FROM v ORDER BY tab_order, ord
