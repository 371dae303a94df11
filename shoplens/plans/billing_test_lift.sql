-- Revenue per session of /billing-2 minus /billing, times last month's billing views, in exact 6-place units.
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
, vol AS (
    SELECT COUNT(DISTINCT website_pageview_id) AS v
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2') AND website_session_id IS NOT NULL
      AND created_at BETWEEN TIMESTAMP '2012-10-27 00:00:00' AND TIMESTAMP '2012-11-27 00:00:00'
), arms AS (
    SELECT MAX(CASE WHEN billing_version_seen = '/billing' THEN rps_e6 END) AS c,
           MAX(CASE WHEN billing_version_seen = '/billing-2' THEN rps_e6 END) AS t
    FROM r
)
SELECT c / 1000000.0 AS control, t / 1000000.0 AS treatment, (t - c) / 1000000.0 AS lift, vol.v AS volume,
       ((t - c) * vol.v) / 1000000.0 AS projected_gain
FROM arms, vol
