-- Monthly sessions of all traffic before the cutoff, their orders and conversion rate.
WITH j AS (
    SELECT CAST(year(s.created_at) AS INTEGER) AS yr, CAST(month(s.created_at) AS INTEGER) AS mth,
           s.website_session_id, o.order_id
    FROM website_sessions s
    LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
    WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
), m AS (
    SELECT yr, mth, COUNT(DISTINCT website_session_id) AS sessions, COUNT(DISTINCT order_id) AS orders
    FROM j GROUP BY yr, mth
)
SELECT yr, mth, sessions, orders,
       ((2 * orders * 10000 + sessions) // (2 * NULLIF(sessions, 0))) / 10000.0 AS conversion_rate
FROM m
