-- Revenue per billing-page session per version, summed per billing pageview as originally written.
WITH pv AS (
    SELECT DISTINCT website_pageview_id, website_session_id, pageview_url
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2')
      AND created_at > TIMESTAMP '2012-09-10 00:00:00' AND created_at > TIMESTAMP '2012-11-10 00:00:00'
), x AS (
    SELECT pv.website_session_id, pv.pageview_url AS billing_version_seen, o.price_usd
    FROM pv LEFT JOIN shop_orders o ON o.website_session_id = pv.website_session_id
), g AS (
    SELECT billing_version_seen, COUNT(DISTINCT website_session_id) AS sessions,
           CAST(SUM(price_usd) * 100 AS HUGEINT) AS cents
    FROM x GROUP BY 1
)
SELECT billing_version_seen, sessions,
       ((2 * cents * 10000 + sessions) // (2 * NULLIF(sessions, 0))) / 1000000.0 AS revenue_per_billing_page_seen
FROM g
