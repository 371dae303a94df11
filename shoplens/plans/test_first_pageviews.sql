-- Per test-traffic session before 2012-07-28: its lowest pageview id since the test start.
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
SELECT * FROM firsts
