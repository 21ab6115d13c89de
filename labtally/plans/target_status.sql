-- May 2026 operations ratios per tab judged against the month cut points.
WITH card AS ({{ops_scorecard}}),
cuts AS ({{target_resolve}}),
vals AS (
  SELECT tab_order, tab, 'otd' AS metric, otd AS value FROM card
  UNION ALL SELECT tab_order, tab, 'quality', quality FROM card
  UNION ALL SELECT tab_order, tab, 'tat', tat FROM card
  UNION ALL SELECT tab_order, tab, 'remake', remake_rate FROM card
)
SELECT v.tab_order, v.tab, v.metric, v.value, c.cut_point, c.cut_source,
       CASE WHEN v.value IS NULL OR c.cut_point IS NULL THEN NULL
            WHEN c.direction = 'higher' THEN CASE WHEN v.value >= c.cut_point THEN 'good' ELSE 'bad' END
            ELSE CASE WHEN v.value <= c.cut_point THEN 'good' ELSE 'bad' END END AS status
FROM vals v LEFT JOIN cuts c ON c.tab = v.tab AND c.metric = v.metric AND c.range_name = 'month'
