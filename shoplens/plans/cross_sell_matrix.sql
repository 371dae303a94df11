-- Per primary product: orders, and count and share of them cross-selling products 1 to 4.
WITH pairs AS (
    SELECT o.order_id, o.primary_product_id, i.product_id AS x
    FROM shop_orders o
    LEFT JOIN order_items i ON i.order_id = o.order_id AND i.is_primary_item = 0
    WHERE o.created_at > TIMESTAMP '2014-12-05 00:00:00'
), c AS (
    SELECT primary_product_id,
           COUNT(DISTINCT order_id) AS total_orders,
           COUNT(DISTINCT CASE WHEN x = 1 THEN order_id END) AS x_sold_prod1,
           COUNT(DISTINCT CASE WHEN x = 2 THEN order_id END) AS x_sold_prod2,
           COUNT(DISTINCT CASE WHEN x = 3 THEN order_id END) AS x_sold_prod3,
           COUNT(DISTINCT CASE WHEN x = 4 THEN order_id END) AS x_sold_prod4
    FROM pairs
    GROUP BY 1
)
SELECT primary_product_id, total_orders, x_sold_prod1, x_sold_prod2, x_sold_prod3, x_sold_prod4,
       ((2 * x_sold_prod1 * 10000 + total_orders) // (2 * total_orders)) / 10000.0 AS x_sold_prod1_rate,
       ((2 * x_sold_prod2 * 10000 + total_orders) // (2 * total_orders)) / 10000.0 AS x_sold_prod2_rate,
       ((2 * x_sold_prod3 * 10000 + total_orders) // (2 * total_orders)) / 10000.0 AS x_sold_prod3_rate,
       ((2 * x_sold_prod4 * 10000 + total_orders) // (2 * total_orders)) / 10000.0 AS x_sold_prod4_rate
FROM c
