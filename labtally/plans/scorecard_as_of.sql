-- Every tab, range and ratio metric as of 2026-06-09, judged against the cut point in force.
WITH card AS ({{scorecard_as_of_ranges}}),
cuts AS ({{target_resolve}}),
vals AS (
  SELECT tab_order, tab, range_name, 'otd' AS metric, otd AS value FROM card
  UNION ALL SELECT tab_order, tab, range_name, 'quality', quality FROM card
  UNION ALL SELECT tab_order, tab, range_name, 'tat', tat FROM card
  UNION ALL SELECT tab_order, tab, range_name, 'remake', remake_rate FROM card
)
SELECT v.tab_order, v.tab, v.range_name, v.metric, v.value, c.cut_point, c.cut_source,
       CASE WHEN v.value IS NULL OR c.cut_point IS NULL THEN NULL
            WHEN c.direction = 'higher' THEN CASE WHEN v.value >= c.cut_point THEN 'good' ELSE 'bad' END
            ELSE CASE WHEN v.value <= c.cut_point THEN 'good' ELSE 'bad' END END AS status
FROM vals v
LEFT JOIN cuts c ON c.tab = v.tab AND c.metric = v.metric
  AND c.range_name = CASE v.range_name WHEN 'day_prior' THEN 'day'
                                       WHEN 'prior_month' THEN 'month' ELSE v.range_name END
