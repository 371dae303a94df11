-- The first page of every session with pageviews, by lowest pageview id.
WITH firsts AS (
    SELECT website_session_id, MIN(website_pageview_id) AS landing_pageview_id
    FROM website_pageviews
    WHERE website_session_id IS NOT NULL
    GROUP BY 1
)
SELECT DISTINCT f.website_session_id, f.landing_pageview_id, p.pageview_url AS landing_page, p.created_at AS landed_at
FROM firsts f
JOIN website_pageviews p ON p.website_pageview_id = f.landing_pageview_id
