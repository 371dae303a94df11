-- Quarterly attach rate of each add-on product to each primary product.
WITH o AS (
    SELECT order_id, primary_product_id,
           CAST(year(created_at) AS INTEGER) AS yr, CAST(quarter(created_at) AS INTEGER) AS qtr
    FROM shop_orders
), totals AS (
    SELECT yr, qtr, primary_product_id, COUNT(DISTINCT order_id) AS primary_orders
    FROM o GROUP BY 1, 2, 3
), addons AS (
    SELECT o.yr, o.qtr, o.primary_product_id, i.product_id AS cross_sell_product_id,
           COUNT(DISTINCT o.order_id) AS orders_with_addon
    FROM o JOIN order_items i ON i.order_id = o.order_id AND i.is_primary_item = 0
    GROUP BY 1, 2, 3, 4
)
SELECT a.yr, a.qtr, a.primary_product_id, a.cross_sell_product_id, t.primary_orders, a.orders_with_addon,
       ((2 * a.orders_with_addon * 10000 + t.primary_orders) // (2 * t.primary_orders)) / 10000.0 AS attach_rate
FROM addons a
JOIN totals t USING (yr, qtr, primary_product_id)
