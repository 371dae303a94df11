-- Quarterly sessions, orders, conversion and revenue figures, by the session's quarter.
-- Ratios round half away from zero in integer arithmetic (money in cents).
WITH per_session AS (
    SELECT s.website_session_id,
           CAST(year(s.created_at) AS INTEGER) AS yr,
           CAST(quarter(s.created_at) AS INTEGER) AS qtr,
           o.order_id,
           o.price_usd
    FROM website_sessions s
    LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
),
q AS (
    SELECT yr, qtr,
           COUNT(DISTINCT website_session_id) AS sessions,
           COUNT(DISTINCT order_id) AS orders,
           SUM(price_usd) AS revenue,
           CAST(SUM(price_usd) * 100 AS HUGEINT) AS cents
    FROM per_session
    GROUP BY yr, qtr
)
SELECT yr, qtr, sessions, orders,
       ((2 * orders * 10000 + sessions) // (2 * NULLIF(sessions, 0))) / 10000.0 AS conversion_rate,
       revenue,
       ((2 * cents * 10000 + orders) // (2 * NULLIF(orders, 0))) / 1000000.0 AS revenue_per_order,
       ((2 * cents * 10000 + sessions) // (2 * NULLIF(sessions, 0))) / 1000000.0 AS revenue_per_session
FROM q
ORDER BY yr, qtr
