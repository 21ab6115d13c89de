-- Shipment rows and distinct cases per reason a daily table would leave them out.
WITH flags AS (
  SELECT trim(account_number, ' ') AS k,
         bool_or(coalesce(lower(trim(market_segment, ' ')) = 'university', false)) AS excluded
  FROM accounts GROUP BY 1
),
r AS (
  SELECT s.case_number,
    s.report_date IS NULL AS null_date,
    coalesce(s.report_date < DATE '2024-04-01', false) AS before_floor,
    NOT coalesce(trim(s.case_number, ' ') <> '', false) AS blank_case,
    NOT coalesce(trim(s.business_unit_l2, ' ') <> '', false) AS blank_l2,
    NOT coalesce(trim(s.business_unit_l1, ' ') <> '', false) AS blank_l1,
    coalesce(trim(s.business_unit_l2, ' ') <> '' AND s.business_unit_l2 <> trim(s.business_unit_l2, ' '), false) AS padded_l2,
    NOT coalesce(s.is_shipped_case, false) AS not_shipped,
    s.account_id IS NULL OR f.k IS NULL AS unknown_account,
    coalesce(f.excluded, false) AS university
  FROM shipped_cases s LEFT JOIN flags f ON f.k = trim(s.account_id, ' ')
),
reasons(ord, reason) AS (VALUES (0, 'null_date'), (1, 'before_floor'), (2, 'blank_case'), (3, 'blank_l2'),
  (4, 'blank_l1'), (5, 'padded_l2'), (6, 'not_shipped'), (7, 'unknown_account'), (8, 'university')),
hits AS (
  SELECT 'null_date' AS reason, case_number FROM r WHERE null_date
  UNION ALL SELECT 'before_floor', case_number FROM r WHERE before_floor
  UNION ALL SELECT 'blank_case', case_number FROM r WHERE blank_case
  UNION ALL SELECT 'blank_l2', case_number FROM r WHERE blank_l2
  UNION ALL SELECT 'blank_l1', case_number FROM r WHERE blank_l1
  UNION ALL SELECT 'padded_l2', case_number FROM r WHERE padded_l2
  UNION ALL SELECT 'not_shipped', case_number FROM r WHERE not_shipped
  UNION ALL SELECT 'unknown_account', case_number FROM r WHERE unknown_account
  UNION ALL SELECT 'university', case_number FROM r WHERE university
)
SELECT x.reason, CAST(count(h.reason) AS BIGINT) AS row_count,
       CAST(count(DISTINCT h.case_number) AS BIGINT) AS case_count
FROM reasons x LEFT JOIN hits h ON h.reason = x.reason
GROUP BY x.ord, x.reason ORDER BY x.ord
