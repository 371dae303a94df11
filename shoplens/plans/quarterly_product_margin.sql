-- Quarterly items, revenue, margin and margin share per product, with its name.
-- The share rounds half away from zero on whole cents.
WITH q AS (
    SELECT CAST(year(created_at) AS INTEGER) AS yr, CAST(quarter(created_at) AS INTEGER) AS qtr, product_id,
           COUNT(*) AS items_sold,
           SUM(price_usd) AS revenue,
           SUM(price_usd - cogs_usd) AS margin,
           CAST(SUM(price_usd) * 100 AS HUGEINT) AS rev_c,
           CAST(SUM(price_usd - cogs_usd) * 100 AS HUGEINT) AS mar_c
    FROM order_items
    GROUP BY 1, 2, 3
)
SELECT q.yr, q.qtr, q.product_id, p.product_name, q.items_sold, q.revenue, q.margin,
       sign(q.mar_c) * ((2 * abs(q.mar_c) * 1000000 + abs(q.rev_c)) // (2 * NULLIF(abs(q.rev_c), 0)))
           * sign(q.rev_c) / 1000000.0 AS margin_rate
FROM q
LEFT JOIN products p ON p.product_id = q.product_id
