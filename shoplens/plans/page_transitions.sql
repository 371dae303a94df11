-- From every page to the next one of the same session; NULL is where the session ends.
WITH views AS (
    SELECT DISTINCT website_pageview_id, website_session_id, pageview_url
    FROM website_pageviews
    WHERE website_session_id IS NOT NULL
),
steps AS (
    SELECT website_session_id, pageview_url AS from_page,
           lead(pageview_url) OVER (PARTITION BY website_session_id ORDER BY website_pageview_id) AS to_page
    FROM views
),
pairs AS (
    SELECT from_page, to_page, count(*) AS views, count(DISTINCT website_session_id) AS sessions
    FROM steps
    GROUP BY from_page, to_page
),
totals AS (SELECT from_page, count(*) AS n FROM steps GROUP BY from_page)
SELECT from_page, to_page, views, sessions, ((2 * views * 10000 + n) // (2 * n)) / 10000.0 AS share
FROM pairs JOIN totals USING (from_page)
