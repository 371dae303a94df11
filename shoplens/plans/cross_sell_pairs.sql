-- Those orders with each cross-sold add-on item, or one row with none.
SELECT o.order_id, o.primary_product_id, o.created_at AS ordered_at, i.product_id AS cross_sell_product_id
FROM shop_orders o
LEFT JOIN order_items i ON i.order_id = o.order_id AND i.is_primary_item = 0
WHERE o.created_at > TIMESTAMP '2014-12-05 00:00:00'
