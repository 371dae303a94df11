-- Rows looked at and rows that fail, for each check of the tables against each other.
WITH views AS (SELECT DISTINCT website_pageview_id, website_session_id, pageview_url FROM website_pageviews),
checked AS (
    SELECT 'pageview_session' AS check_name, website_session_id NOT IN (SELECT website_session_id FROM website_sessions) AS failed
    FROM views WHERE website_session_id IS NOT NULL
    UNION ALL
    SELECT 'order_session', website_session_id NOT IN (SELECT website_session_id FROM website_sessions)
    FROM shop_orders WHERE website_session_id IS NOT NULL
    UNION ALL
    SELECT 'item_order', order_id NOT IN (SELECT order_id FROM shop_orders) FROM order_items WHERE order_id IS NOT NULL
    UNION ALL
    SELECT 'item_product', product_id NOT IN (SELECT product_id FROM products) FROM order_items WHERE product_id IS NOT NULL
    UNION ALL
    SELECT 'refund_item', order_item_id NOT IN (SELECT order_item_id FROM order_items)
    FROM order_item_refunds WHERE order_item_id IS NOT NULL
    UNION ALL
    SELECT 'order_price', o.price_usd <> coalesce((SELECT sum(i.price_usd) FROM order_items i WHERE i.order_id = o.order_id), 0)
    FROM shop_orders o
    UNION ALL
    SELECT 'order_count', o.items_purchased <> (SELECT count(*) FROM order_items i WHERE i.order_id = o.order_id)
    FROM shop_orders o
    UNION ALL
    SELECT 'order_lead', coalesce((
        SELECT list(i.product_id) FROM order_items i WHERE i.order_id = o.order_id AND i.is_primary_item = 1
    ) <> [o.primary_product_id], true)
    FROM shop_orders o
    UNION ALL
    SELECT 'refund_amount', sum(refund_amount_usd) > any_value(price_usd)
    FROM order_items JOIN order_item_refunds USING (order_item_id) GROUP BY order_item_id
    UNION ALL
    SELECT 'thankyou_order', website_session_id NOT IN (SELECT website_session_id FROM shop_orders WHERE website_session_id IS NOT NULL)
    FROM (SELECT DISTINCT website_session_id FROM views WHERE pageview_url = '/thank-you-for-your-order' AND website_session_id IS NOT NULL)
)
SELECT check_name, count(*) AS rows_checked, count_if(failed) AS rows_failed FROM checked GROUP BY check_name
