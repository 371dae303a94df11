-- Quarterly sessions, orders and conversion per exact device type; NULL is its own group.
WITH g AS (
    SELECT CAST(year(s.created_at) AS INTEGER) AS yr, CAST(quarter(s.created_at) AS INTEGER) AS qtr,
           s.device_type,
           COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders
    FROM website_sessions s
    LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
    GROUP BY 1, 2, 3
)
SELECT yr, qtr, device_type, sessions, orders,
       ((2 * orders * 10000 + sessions) // (2 * NULLIF(sessions, 0))) / 10000.0 AS conversion_rate
FROM g
