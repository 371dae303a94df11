-- Orders placed after the day the fourth product became a primary product.
SELECT order_id, primary_product_id, created_at AS ordered_at
FROM shop_orders
WHERE created_at > TIMESTAMP '2014-12-05 00:00:00'
