-- Distinct cases per tab and calendar period, counted directly, beside the summed daily counts.
WITH daily AS ({{otd_daily_ops}}),
kept AS (
  SELECT s.report_date, s.business_unit_l2, trim(s.case_number, ' ') AS case_number, coalesce(s.is_on_time_delivery, false) AS on_time
  FROM shipped_cases s
  WHERE s.report_date >= DATE '2024-04-01' AND s.is_shipped_case AND trim(s.business_unit_l2, ' ') <> '' AND trim(s.case_number, ' ') <> ''
    AND NOT EXISTS (SELECT 1 FROM accounts a WHERE trim(a.account_number, ' ') = trim(s.account_id, ' ') AND lower(trim(a.market_segment, ' ')) = 'university')
),
periods AS (
  SELECT DISTINCT d AS day, unnest(['month', 'quarter', 'year', 'history']) AS range_name,
         unnest([date_trunc('month', d)::DATE, date_trunc('quarter', d)::DATE, date_trunc('year', d)::DATE, DATE '2024-04-01']) AS start_date
  FROM (SELECT DISTINCT report_date AS d FROM kept)
),
own AS (SELECT k.*, coalesce(t.tab, 'other') AS tab FROM kept k LEFT JOIN tabs t ON t.business_unit_l2 = k.business_unit_l2),
truth AS (
  SELECT tab, range_name, start_date, count(DISTINCT case_number) AS case_count, count(DISTINCT case_number) FILTER (on_time) AS on_time_case_count
  FROM (SELECT * FROM own UNION ALL SELECT * REPLACE ('all' AS tab) FROM own) o JOIN periods p ON p.day = o.report_date GROUP BY ALL
),
own_daily AS (SELECT d.*, coalesce(t.tab, 'other') AS tab FROM daily d LEFT JOIN tabs t ON t.business_unit_l2 = d.business_unit_l2),
summed AS (
  SELECT tab, range_name, start_date, CAST(sum(shipped_case_count) AS BIGINT) AS n, CAST(sum(on_time_case_count) AS DOUBLE) AS n_on_time
  FROM (SELECT * FROM own_daily UNION ALL SELECT * REPLACE ('all' AS tab) FROM own_daily) o JOIN periods p ON p.day = o.report_date GROUP BY ALL
)
SELECT tab, range_name, start_date, case_count, on_time_case_count, on_time_case_count / case_count::DOUBLE AS otd,
       n AS summed_case_count, n_on_time / n AS summed_otd
FROM truth JOIN summed USING (tab, range_name, start_date)
