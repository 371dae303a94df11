-- The highest test-traffic session id before 2012-11-27 that viewed /home.
WITH last_ctl AS (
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
SELECT * FROM last_ctl
