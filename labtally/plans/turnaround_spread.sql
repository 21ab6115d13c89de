-- Median and 90th percentile turnaround of cases per tab and month, and the share within target.
WITH per_case AS (
  SELECT report_date, business_unit_l1, business_unit_l2, case_number, max(tat_business_days) AS days
  FROM shipped_cases s
  WHERE report_date >= DATE '2024-04-01' AND tat_business_days IS NOT NULL AND case_number IS NOT NULL
    AND trim(business_unit_l2, ' ') <> ''
    AND NOT EXISTS (SELECT 1 FROM accounts a WHERE trim(a.account_number, ' ') = trim(s.account_id, ' ')
                    AND lower(trim(a.market_segment, ' ')) = 'university')
  GROUP BY ALL
),
own AS (
  SELECT p.*, coalesce(t.tab, 'other') AS own_tab
  FROM per_case p LEFT JOIN tabs t ON t.business_unit_l2 = p.business_unit_l2
)
SELECT t.tab_order, t.tab, CAST(date_trunc('month', o.report_date) AS DATE) AS report_month,
       count(*) AS case_count, quantile_disc(days, 0.5) AS p50_days, quantile_disc(days, 0.9) AS p90_days,
       c.cut_point, avg(CASE WHEN days <= c.cut_point THEN 1.0 ELSE 0.0 END) AS within_target
FROM own o JOIN tabs t ON t.tab = 'all' OR t.tab = o.own_tab
JOIN ({{target_resolve}}) c ON c.tab = t.tab AND c.range_name = 'month' AND c.metric = 'tat'
GROUP BY ALL
