-- Monthly sales per product less their refunds; refunds of no known item stand by themselves.
WITH refunds AS (
    SELECT order_item_id, sum(refund_amount_usd) AS refunds FROM order_item_refunds GROUP BY order_item_id
),
entries AS (
    SELECT i.created_at, i.product_id, 1 AS sold, CASE WHEN r.order_item_id IS NULL THEN 0 ELSE 1 END AS refunded,
           i.price_usd AS revenue, coalesce(i.price_usd - i.cogs_usd, 0) AS margin, coalesce(r.refunds, 0) AS refunds
    FROM order_items i LEFT JOIN refunds r ON r.order_item_id = i.order_item_id
    UNION ALL
    SELECT created_at, NULL, 0, 0, 0, 0, refund_amount_usd
    FROM order_item_refunds f
    WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_item_id = f.order_item_id)
),
totals AS (
    SELECT CAST(year(created_at) AS INTEGER) AS yr, CAST(month(created_at) AS INTEGER) AS mth, product_id,
           sum(sold) AS items_sold, sum(refunded) AS items_refunded, sum(revenue) AS revenue, sum(margin) AS margin, sum(refunds) AS refunds
    FROM entries
    GROUP BY ALL
)
SELECT yr, mth, product_id, items_sold, items_refunded,
       ((2 * items_refunded * 10000 + items_sold) // (2 * nullif(items_sold, 0))) / 10000.0 AS refund_rate,
       revenue, refunds, revenue - refunds AS net_revenue, margin - refunds AS net_margin
FROM totals
