-- The order book per tab and month: each order line from its received date to its first invoice.
WITH lines AS (
  SELECT DISTINCT ON (i.line_item_id) coalesce(i.price_net, 0) AS value, i.received_date AS came, trim(p.business_unit_l2, ' ') AS unit,
         greatest(i.received_date, (SELECT min(report_date) FROM invoice_lines v WHERE v.line_item_id = i.line_item_id)) AS gone_or_came,
         EXISTS (SELECT 1 FROM invoice_lines v WHERE v.line_item_id = i.line_item_id AND v.report_date IS NOT NULL) AS billed
  FROM line_items i JOIN products p ON p.product_id = trim(i.product_number, ' ')
  WHERE trim(p.business_unit_l2, ' ') <> '' AND i.received_date IS NOT NULL
),
own AS (SELECT value, came, CASE WHEN billed THEN gone_or_came END AS gone, coalesce(t.tab, 'other') AS tab FROM lines l LEFT JOIN tabs t ON t.business_unit_l2 = l.unit),
tagged AS (SELECT * FROM own UNION ALL SELECT * REPLACE ('all' AS tab) FROM own),
months AS (SELECT CAST(d AS DATE) AS m, CAST(d + INTERVAL 1 MONTH AS DATE) AS following FROM generate_series(DATE '2024-04-01', DATE '2026-06-01', INTERVAL 1 MONTH) s(d)),
sums AS (
  SELECT tab, m, sum(value) FILTER (came < m AND (gone IS NULL OR gone >= m)) AS opening, sum(value) FILTER (came >= m AND came < following) AS booked,
         sum(value) FILTER (gone >= m AND gone < following) AS invoiced, sum(value) FILTER (came < following AND (gone IS NULL OR gone >= following)) AS closing,
         sum(value) FILTER (came < m AND (gone IS NULL OR gone >= following)) AS carried
  FROM tagged, months GROUP BY ALL
)
SELECT t.tab, months.m AS report_month, CAST(coalesce(opening, 0) AS DECIMAL(28,2)) AS opening, CAST(coalesce(booked, 0) AS DECIMAL(28,2)) AS booked,
       CAST(coalesce(invoiced, 0) AS DECIMAL(28,2)) AS invoiced, CAST(coalesce(closing, 0) AS DECIMAL(28,2)) AS closing, CAST(coalesce(carried, 0) AS DECIMAL(28,2)) AS carried
FROM tabs t CROSS JOIN months LEFT JOIN sums s ON s.tab = t.tab AND s.m = months.m
