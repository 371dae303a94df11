-- Monthly sessions, orders and revenue per session by billing version seen.
WITH pairs AS (
    SELECT DISTINCT website_session_id, pageview_url AS billing_version_seen,
           CAST(year(created_at) AS INTEGER) AS yr, CAST(month(created_at) AS INTEGER) AS mth
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2') AND website_session_id IS NOT NULL
), x AS (
    SELECT DISTINCT p.yr, p.mth, p.billing_version_seen, p.website_session_id, o.order_id, o.price_usd
    FROM pairs p LEFT JOIN shop_orders o ON o.website_session_id = p.website_session_id
), g AS (
    SELECT yr, mth, billing_version_seen, COUNT(DISTINCT website_session_id) AS sessions,
           COUNT(DISTINCT order_id) AS orders, SUM(price_usd) AS revenue,
           CAST(SUM(price_usd) * 100 AS HUGEINT) AS cents
    FROM x GROUP BY 1, 2, 3
)
SELECT yr, mth, billing_version_seen, sessions, orders, revenue,
       ((2 * cents * 10000 + sessions) // (2 * NULLIF(sessions, 0))) / 1000000.0 AS revenue_per_billing_page_seen
FROM g
