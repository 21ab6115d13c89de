-- May 2026 product-native against location-override bookings per L2.
WITH p AS (SELECT business_unit_l2, CAST(sum(bookings) AS DECIMAL(28,2)) AS product_bookings
           FROM ({{bookings_daily_l2}}) WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31' GROUP BY 1),
i AS (SELECT trim(business_unit_l2, ' ') AS business_unit_l2,
             CAST(sum(bookings) AS DECIMAL(28,2)) AS invoice_bookings
      FROM ({{bookings_by_mode}})
      WHERE report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31' AND trim(business_unit_l2, ' ') <> ''
      GROUP BY 1),
j AS (
  SELECT coalesce(i.business_unit_l2, p.business_unit_l2) AS business_unit_l2,
         p.product_bookings, i.invoice_bookings,
         CAST(coalesce(i.invoice_bookings, 0) - coalesce(p.product_bookings, 0) AS DECIMAL(38,2)) AS diff
  FROM i FULL OUTER JOIN p ON i.business_unit_l2 = p.business_unit_l2
)
SELECT business_unit_l2, product_bookings, invoice_bookings, diff,
       CAST(diff AS DOUBLE) / nullif(CAST(product_bookings AS DOUBLE), 0) AS diff_pct
FROM j
