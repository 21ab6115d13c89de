-- Cut point in force per tab, range and metric: the tab's target, else the standard.
WITH ranges(range_name) AS (VALUES ('day'), ('week'), ('month'), ('quarter'), ('year')),
standards(metric, standard, direction) AS (
  VALUES ('otd', 0.92, 'higher'), ('quality', 0.95, 'higher'),
         ('tat', 5.0, 'lower'), ('remake', 0.05, 'lower')
),
own AS (SELECT tab, range_name, metric, max(target) AS target FROM targets GROUP BY 1, 2, 3)
SELECT t.tab, r.range_name, s.metric,
       CAST(coalesce(o.target, s.standard) AS DOUBLE) AS cut_point,
       CASE WHEN o.target IS NOT NULL THEN 'target' ELSE 'standard' END AS cut_source,
       s.direction
FROM tabs t CROSS JOIN ranges r CROSS JOIN standards s
LEFT JOIN own o ON o.tab = t.tab AND o.range_name = r.range_name AND o.metric = s.metric
