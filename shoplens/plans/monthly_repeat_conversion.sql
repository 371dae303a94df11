-- Monthly sessions, orders, conversion and revenue of new and of repeat visitors.
WITH s AS (
    SELECT s.website_session_id, s.is_repeat_session,
           CAST(year(s.created_at) AS INTEGER) AS yr, CAST(month(s.created_at) AS INTEGER) AS mth,
           o.order_id, o.price_usd
    FROM website_sessions s
    LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
), m AS (
    SELECT yr, mth,
           COUNT(DISTINCT CASE WHEN is_repeat_session = 0 THEN website_session_id END) AS new_sessions,
           COUNT(DISTINCT CASE WHEN is_repeat_session = 0 THEN order_id END) AS new_orders,
           SUM(CASE WHEN is_repeat_session = 0 THEN price_usd END) AS new_revenue,
           COUNT(DISTINCT CASE WHEN is_repeat_session = 1 THEN website_session_id END) AS repeat_sessions,
           COUNT(DISTINCT CASE WHEN is_repeat_session = 1 THEN order_id END) AS repeat_orders,
           SUM(CASE WHEN is_repeat_session = 1 THEN price_usd END) AS repeat_revenue
    FROM s GROUP BY 1, 2
)
SELECT yr, mth,
       new_sessions, new_orders,
       ((2 * new_orders * 10000 + new_sessions) // (2 * NULLIF(new_sessions, 0))) / 10000.0 AS new_conv_rate,
       new_revenue,
       repeat_sessions, repeat_orders,
       ((2 * repeat_orders * 10000 + repeat_sessions) // (2 * NULLIF(repeat_sessions, 0))) / 10000.0
           AS repeat_conv_rate,
       repeat_revenue
FROM m
ORDER BY yr, mth
