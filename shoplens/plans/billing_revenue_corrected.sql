-- Revenue per billing-page session per version during the test, each order once per version.
WITH pairs AS (
    SELECT DISTINCT website_session_id, pageview_url AS billing_version_seen
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2') AND website_session_id IS NOT NULL
      AND created_at > TIMESTAMP '2012-09-10 00:00:00' AND created_at < TIMESTAMP '2012-11-10 00:00:00'
), x AS (
    SELECT DISTINCT p.website_session_id, p.billing_version_seen, o.order_id, o.price_usd
    FROM pairs p LEFT JOIN shop_orders o ON o.website_session_id = p.website_session_id
), g AS (
    SELECT billing_version_seen, COUNT(DISTINCT website_session_id) AS sessions,
           CAST(SUM(price_usd) * 100 AS HUGEINT) AS cents
    FROM x GROUP BY 1
), r AS (
    SELECT billing_version_seen, sessions,
           (2 * cents * 10000 + sessions) // (2 * NULLIF(sessions, 0)) AS rps_e6
    FROM g
)
SELECT billing_version_seen, sessions, rps_e6 / 1000000.0 AS revenue_per_billing_page_seen FROM r
