-- Expected shipments of open cases on the ten business days after 2026-06-09.
WITH open_rows AS (SELECT tab, age_days AS age FROM ({{open_cases_as_of}}) WHERE tab IS NOT NULL),
took AS (
  SELECT coalesce(t.tab, 'other') AS tab, days FROM (
    SELECT report_date, business_unit_l1, business_unit_l2, case_number, max(tat_business_days) AS days
    FROM shipped_cases s
    WHERE report_date >= DATE '2024-04-01' AND tat_business_days IS NOT NULL AND case_number IS NOT NULL AND trim(business_unit_l2, ' ') <> ''
      AND NOT EXISTS (SELECT 1 FROM accounts a WHERE trim(a.account_number, ' ') = trim(s.account_id, ' ') AND lower(trim(a.market_segment, ' ')) = 'university')
    GROUP BY ALL) c LEFT JOIN tabs t ON t.business_unit_l2 = c.business_unit_l2
),
n AS (SELECT tab, days, count(*) AS cases FROM took GROUP BY ALL),
ages AS (SELECT tab, age, count(*) AS waiting FROM open_rows GROUP BY ALL),
slower AS (SELECT a.*, (SELECT coalesce(sum(cases), 0) FROM n WHERE n.tab = a.tab AND n.days > a.age) AS slower FROM ages a),
coming AS (
  SELECT CAST(d AS DATE) AS ship_date, row_number() OVER (ORDER BY d) AS ahead FROM generate_series(DATE '2026-06-10', DATE '2026-07-20', INTERVAL 1 DAY) s(d)
  WHERE isodow(d) < 6 AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM holidays)
)
SELECT t.tab, c.ship_date,
       coalesce((SELECT sum(s.waiting * CAST(n.cases AS DOUBLE) / s.slower) FROM slower s JOIN n ON n.tab = s.tab AND n.days = s.age + c.ahead
                 WHERE s.tab = t.tab AND s.slower > 0), 0) AS expected_cases,
       CAST(coalesce((SELECT sum(waiting) FROM slower s WHERE s.tab = t.tab), 0) AS BIGINT) AS open_count,
       CAST(coalesce((SELECT sum(waiting) FROM slower s WHERE s.tab = t.tab AND slower = 0), 0) AS BIGINT) AS stuck_count
FROM tabs t CROSS JOIN coming c WHERE t.tab <> 'all' AND c.ahead <= 10
