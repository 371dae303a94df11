-- Monthly sessions, orders and conversion per landing page.
WITH firsts AS (
    SELECT website_session_id, MIN(website_pageview_id) AS first_id
    FROM website_pageviews WHERE website_session_id IS NOT NULL GROUP BY 1
), landing AS (
    SELECT DISTINCT f.website_session_id, p.pageview_url AS landing_page
    FROM firsts f JOIN website_pageviews p ON p.website_pageview_id = f.first_id
), c AS (
    SELECT CAST(year(s.created_at) AS INTEGER) AS yr, CAST(month(s.created_at) AS INTEGER) AS mth, l.landing_page,
           COUNT(DISTINCT s.website_session_id) AS sessions,
           COUNT(DISTINCT o.order_id) AS orders
    FROM website_sessions s
    JOIN landing l ON l.website_session_id = s.website_session_id
    LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
    GROUP BY 1, 2, 3
)
SELECT yr, mth, landing_page, sessions, orders,
       ((2 * orders * 10000 + sessions) // (2 * NULLIF(sessions, 0))) / 10000.0 AS conversion_rate
FROM c
