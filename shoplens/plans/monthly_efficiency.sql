-- Monthly sessions, orders, conversion, revenue and revenue per order and session, sorted.
WITH m AS (
    SELECT CAST(year(s.created_at) AS INTEGER) AS yr, CAST(month(s.created_at) AS INTEGER) AS mth,
           COUNT(DISTINCT s.website_session_id) AS sessions,
           COUNT(DISTINCT o.order_id) AS orders,
           SUM(o.price_usd) AS revenue,
           CAST(SUM(o.price_usd) * 100 AS HUGEINT) AS cents
    FROM website_sessions s
    LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
    GROUP BY 1, 2
)
SELECT yr, mth, sessions, orders,
       ((2 * orders * 10000 + sessions) // (2 * NULLIF(sessions, 0))) / 10000.0 AS conversion_rate,
       revenue,
       ((2 * cents * 10000 + orders) // (2 * NULLIF(orders, 0))) / 1000000.0 AS revenue_per_order,
       ((2 * cents * 10000 + sessions) // (2 * NULLIF(sessions, 0))) / 1000000.0 AS revenue_per_session
FROM m
ORDER BY yr, mth
