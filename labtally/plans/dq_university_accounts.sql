-- Accounts whose segment mentions 'univ': excluded or not, master rows and shipment rows since the floor.
WITH per_account AS (
  SELECT trim(account_number, ' ') AS account_number,
         bool_or(coalesce(lower(market_segment) LIKE '%univ%', false)) AS candidate,
         bool_or(coalesce(lower(trim(market_segment, ' ')) = 'university', false)) AS excluded,
         CAST(count(*) AS BIGINT) AS account_rows
  FROM accounts GROUP BY 1
),
ship AS (
  SELECT trim(account_id, ' ') AS account_number, count(*) AS n
  FROM shipped_cases WHERE report_date >= DATE '2024-04-01' GROUP BY 1
)
SELECT a.account_number, a.excluded, a.account_rows, CAST(coalesce(s.n, 0) AS BIGINT) AS shipped_row_count
FROM per_account a LEFT JOIN ship s ON s.account_number = a.account_number
WHERE a.candidate
