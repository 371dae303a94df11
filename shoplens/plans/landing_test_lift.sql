-- Conversion of /lander-1 minus /home, times the sessions since the test, in exact 4-place units.
WITH f AS (
    SELECT MIN(website_pageview_id) AS first_test_pv FROM website_pageviews WHERE pageview_url = '/lander-1'
), firsts AS (
    SELECT p.website_session_id, MIN(p.website_pageview_id) AS min_pageview_id
    FROM website_pageviews p
    JOIN website_sessions s ON s.website_session_id = p.website_session_id
    CROSS JOIN f
    WHERE s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
      AND s.created_at < TIMESTAMP '2012-07-28 00:00:00'
      AND p.website_pageview_id >= f.first_test_pv
    GROUP BY 1
), landed AS (
    SELECT DISTINCT f.website_session_id, p.pageview_url AS landing_page
    FROM firsts f JOIN website_pageviews p ON p.website_pageview_id = f.min_pageview_id
    WHERE p.pageview_url IN ('/home', '/lander-1')
)
, conv AS (
    SELECT l.landing_page, COUNT(DISTINCT l.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders
    FROM landed l LEFT JOIN shop_orders o ON o.website_session_id = l.website_session_id
    GROUP BY 1
), conv_rates AS (
    SELECT landing_page, sessions, orders,
           CAST(((2 * orders * 10000 + sessions) // (2 * sessions)) AS BIGINT) AS rate_e4
    FROM conv
)
, last_ctl AS (
    SELECT MAX(s.website_session_id) AS most_recent_gsearch_nonbrand_home_pageview
    FROM website_sessions s
    WHERE s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
      AND s.created_at < TIMESTAMP '2012-11-27 00:00:00'
      AND EXISTS (SELECT 1 FROM website_pageviews p
                  WHERE p.website_session_id = s.website_session_id AND p.pageview_url = '/home')
), since AS (
    SELECT COUNT(DISTINCT s.website_session_id) AS sessions_since_test
    FROM website_sessions s, last_ctl
    WHERE s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
      AND s.created_at < TIMESTAMP '2012-11-27 00:00:00'
      AND s.website_session_id > last_ctl.most_recent_gsearch_nonbrand_home_pageview
)
, arms AS (
    SELECT MAX(CASE WHEN landing_page = '/home' THEN rate_e4 END) AS c,
           MAX(CASE WHEN landing_page = '/lander-1' THEN rate_e4 END) AS t
    FROM conv_rates
)
SELECT c / 10000.0 AS control, t / 10000.0 AS treatment, (t - c) / 10000.0 AS lift,
       since.sessions_since_test AS volume,
       ((t - c) * since.sessions_since_test) / 10000.0 AS projected_gain
FROM arms, since
