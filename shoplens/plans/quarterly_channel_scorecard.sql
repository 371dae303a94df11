-- Per quarter and marketing channel: sessions, orders, conversion, revenue and revenue per session.
WITH tagged AS (
    SELECT website_session_id, created_at, 'gsearch_nonbrand' AS channel FROM website_sessions
        WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
    UNION ALL SELECT website_session_id, created_at, 'bsearch_nonbrand' FROM website_sessions
        WHERE utm_source = 'bsearch' AND utm_campaign = 'nonbrand'
    UNION ALL SELECT website_session_id, created_at, 'brand_search' FROM website_sessions
        WHERE utm_campaign = 'brand'
    UNION ALL SELECT website_session_id, created_at, 'organic_search' FROM website_sessions
        WHERE utm_source IS NULL AND http_referer IS NOT NULL
    UNION ALL SELECT website_session_id, created_at, 'direct_type_in' FROM website_sessions
        WHERE utm_source IS NULL AND http_referer IS NULL
), quarters AS (
    SELECT DISTINCT CAST(year(created_at) AS INTEGER) AS yr, CAST(quarter(created_at) AS INTEGER) AS qtr
    FROM website_sessions
), channels AS (
    SELECT * FROM (VALUES ('gsearch_nonbrand'), ('bsearch_nonbrand'), ('brand_search'),
                          ('organic_search'), ('direct_type_in')) AS v(channel)
), agg AS (
    SELECT CAST(year(t.created_at) AS INTEGER) AS yr, CAST(quarter(t.created_at) AS INTEGER) AS qtr, t.channel,
           COUNT(DISTINCT t.website_session_id) AS sessions,
           COUNT(DISTINCT o.order_id) AS orders,
           SUM(o.price_usd) AS revenue
    FROM tagged t
    LEFT JOIN shop_orders o ON o.website_session_id = t.website_session_id
    GROUP BY 1, 2, 3
), full_grid AS (
    SELECT q.yr, q.qtr, c.channel,
           coalesce(a.sessions, 0) AS sessions, coalesce(a.orders, 0) AS orders, a.revenue,
           CAST(a.revenue * 100 AS HUGEINT) AS cents
    FROM quarters q CROSS JOIN channels c
    LEFT JOIN agg a ON a.yr = q.yr AND a.qtr = q.qtr AND a.channel = c.channel
)
SELECT yr, qtr, channel, sessions, orders,
       ((2 * orders * 10000 + sessions) // (2 * NULLIF(sessions, 0))) / 10000.0 AS conversion_rate,
       revenue,
       ((2 * cents * 10000 + sessions) // (2 * NULLIF(sessions, 0))) / 1000000.0 AS revenue_per_session
FROM full_grid
