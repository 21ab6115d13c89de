-- Cases received but not shipped by 2026-06-09, per tab, with their age in business days.
WITH opened AS (
  SELECT trim(case_number, ' ') AS case_number, min(received_date) AS received_date
  FROM cases WHERE trim(case_number, ' ') <> '' GROUP BY 1 HAVING min(received_date) <= DATE '2026-06-09'
),
open_cases AS (
  SELECT * FROM opened o
  WHERE NOT EXISTS (SELECT 1 FROM shipped_cases s WHERE trim(s.case_number, ' ') = o.case_number
                    AND s.is_shipped_case AND s.report_date <= DATE '2026-06-09')
),
lines AS (SELECT DISTINCT ON (line_item_id) * FROM line_items),
booked AS (
  SELECT trim(l.case_number, ' ') AS case_number, sum(coalesce(l.price_net, 0)) AS price,
         CASE WHEN p.product_id IS NOT NULL THEN coalesce(t.tab, 'other') END AS tab
  FROM lines l
  LEFT JOIN products p ON p.product_id = trim(l.product_number, ' ') AND trim(p.business_unit_l2, ' ') <> ''
  LEFT JOIN tabs t ON t.business_unit_l2 = trim(p.business_unit_l2, ' ')
  GROUP BY ALL
),
working AS (SELECT calendar_date FROM ({{business_calendar}}) WHERE is_business_day AND calendar_date <= DATE '2026-06-09'),
ages AS (
  SELECT d.received_date, count(w.calendar_date) AS age_days
  FROM (SELECT DISTINCT received_date FROM open_cases) d LEFT JOIN working w ON w.calendar_date > d.received_date
  GROUP BY 1
)
SELECT o.case_number, b.tab, o.received_date, CAST(coalesce(b.price, 0) AS DECIMAL(28, 2)) AS booked,
       EXISTS (SELECT 1 FROM shipped_cases s WHERE trim(s.case_number, ' ') = o.case_number) AS posted,
       a.age_days, coalesce(c.cut_point, 5) AS cut_point, a.age_days > coalesce(c.cut_point, 5) AS overdue
FROM open_cases o JOIN ages a ON a.received_date = o.received_date
LEFT JOIN booked b ON b.case_number = o.case_number
LEFT JOIN ({{target_resolve}}) c ON c.tab = b.tab AND c.range_name = 'day' AND c.metric = 'tat'
