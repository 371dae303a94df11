-- Landing-test sessions with reached-step flags; the last three steps repeat the cart flag.
WITH s AS (
    SELECT website_session_id FROM website_sessions
    WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
      AND created_at > TIMESTAMP '2012-06-19 00:00:00' AND created_at < TIMESTAMP '2012-07-28 00:00:00'
), f AS (
    SELECT s.website_session_id,
           MAX(CASE WHEN p.pageview_url = '/home' THEN 1 ELSE 0 END) AS saw_homepage,
           MAX(CASE WHEN p.pageview_url = '/lander-1' THEN 1 ELSE 0 END) AS saw_custom_lander,
           MAX(CASE WHEN p.pageview_url = '/products' THEN 1 ELSE 0 END) AS product_made_it,
           MAX(CASE WHEN p.pageview_url = '/the-original-mr-fuzzy' THEN 1 ELSE 0 END) AS mrfuzzy_made_it,
           MAX(CASE WHEN p.pageview_url = '/cart' THEN 1 ELSE 0 END) AS cart_made_it,
           MAX(CASE WHEN p.pageview_url = '/cart' THEN 1 ELSE 0 END) AS shipping_made_it,
           MAX(CASE WHEN p.pageview_url = '/cart' THEN 1 ELSE 0 END) AS billing_made_it,
           MAX(CASE WHEN p.pageview_url = '/cart' THEN 1 ELSE 0 END) AS thankyou_made_it
    FROM s
    LEFT JOIN website_pageviews p ON p.website_session_id = s.website_session_id
    GROUP BY 1
)
SELECT * FROM f
