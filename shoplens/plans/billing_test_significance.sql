-- Share of sessions that buy per billing version during the test, with the z score of the difference.
WITH seen AS (
    SELECT DISTINCT website_session_id, pageview_url AS billing_version_seen
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2') AND website_session_id IS NOT NULL
      AND created_at > TIMESTAMP '2012-09-10 00:00:00' AND created_at < TIMESTAMP '2012-11-10 00:00:00'
), v AS (
    SELECT billing_version_seen,
           COUNT(DISTINCT s.website_session_id) AS sessions,
           COUNT(DISTINCT o.order_id) AS orders,
           COUNT(DISTINCT o.website_session_id) AS buying_sessions
    FROM seen s LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
    GROUP BY 1
), z AS (
    SELECT a.sessions AS m, b.sessions AS n, a.buying_sessions / a.sessions AS a, b.buying_sessions / b.sessions AS b,
           (a.buying_sessions + b.buying_sessions) / (a.sessions + b.sessions) AS p
    FROM v a JOIN v b ON a.billing_version_seen = '/billing' AND b.billing_version_seen = '/billing-2'
)
SELECT billing_version_seen, sessions, orders, buying_sessions,
       ((2 * buying_sessions * 10000 + sessions) // (2 * sessions)) / 10000.0 AS buying_rate,
       (SELECT CASE WHEN p > 0 AND p < 1 THEN (b - a) / sqrt(p * (1 - p) * (1 / m + 1 / n)) END FROM z) AS z_score
FROM v
