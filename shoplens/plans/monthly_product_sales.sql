-- Monthly items sold, revenue and margin per product.
SELECT CAST(year(created_at) AS INTEGER) AS yr, CAST(month(created_at) AS INTEGER) AS mth, product_id,
       COUNT(*) AS items_sold,
       SUM(price_usd) AS revenue,
       SUM(price_usd - cogs_usd) AS margin
FROM order_items
GROUP BY 1, 2, 3
