-- Monthly change of the lab-wide ratios split into each tab's own change and its changed share.
WITH kept AS (
  SELECT d.*, coalesce(t.tab, 'other') AS own_tab, CAST(date_trunc('month', report_date) AS DATE) AS report_month
  FROM ({{ops_daily_measures}}) d LEFT JOIN tabs t ON t.business_unit_l2 = d.business_unit_l2
  WHERE d.business_unit_l2 <> ''
),
months AS (SELECT CAST(m AS DATE) AS report_month FROM generate_series(DATE '2024-04-01', DATE '2026-06-01', INTERVAL 1 MONTH) g(m)),
sums AS (
  SELECT t.tab, m.report_month, sum(otd_shipped) AS shipped, sum(on_time) AS on_time, sum(tat_cases) AS tat_cases,
         sum(tat_sum) AS tat_sum, sum(remake_shipped) AS cases, sum(remakes) AS remakes, sum(lab_fault) AS faults
  FROM tabs t CROSS JOIN months m
  LEFT JOIN kept k ON k.report_month = m.report_month AND (t.tab = 'all' OR t.tab = k.own_tab)
  GROUP BY ALL
),
vals AS (
  SELECT tab, report_month, 'otd' AS metric, on_time / nullif(shipped, 0) AS value, shipped AS base FROM sums
  UNION ALL SELECT tab, report_month, 'quality', 1 - faults / nullif(cases, 0), cases FROM sums
  UNION ALL SELECT tab, report_month, 'tat', tat_sum / nullif(tat_cases, 0), tat_cases FROM sums
  UNION ALL SELECT tab, report_month, 'remake', remakes / nullif(cases, 0), cases FROM sums
),
months_of_tabs AS (
  SELECT v.report_month, v.metric, v.tab, v.value, p.value AS previous_value,
         coalesce(v.base / nullif(a.base, 0), 0) AS share, coalesce(p.base / nullif(b.base, 0), 0) AS previous_share,
         a.value AS lab, b.value AS previous_lab
  FROM vals v
  JOIN vals p ON p.tab = v.tab AND p.metric = v.metric AND p.report_month = v.report_month - INTERVAL 1 MONTH
  JOIN vals a ON a.tab = 'all' AND a.metric = v.metric AND a.report_month = v.report_month
  JOIN vals b ON b.tab = 'all' AND b.metric = v.metric AND b.report_month = p.report_month
  WHERE v.tab <> 'all'
)
SELECT report_month, metric, tab, value, previous_value, share, previous_share,
       CASE WHEN lab IS NULL OR previous_lab IS NULL THEN NULL
            ELSE round(coalesce(share * (value - previous_value), 0), 10) END AS rate_effect,
       CASE WHEN lab IS NULL OR previous_lab IS NULL THEN NULL
            WHEN previous_value IS NOT NULL THEN round((share - previous_share) * (previous_value - previous_lab), 10)
            ELSE round(coalesce(share * (value - previous_lab), 0), 10) END AS mix_effect
FROM months_of_tabs
