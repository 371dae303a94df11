-- Every session with 0/1 flags of the funnel pages it viewed; either billing page counts.
SELECT s.website_session_id,
       MAX(CASE WHEN p.pageview_url = '/home' THEN 1 ELSE 0 END) AS saw_homepage,
       MAX(CASE WHEN p.pageview_url = '/lander-1' THEN 1 ELSE 0 END) AS saw_custom_lander,
       MAX(CASE WHEN p.pageview_url = '/products' THEN 1 ELSE 0 END) AS product_made_it,
       MAX(CASE WHEN p.pageview_url = '/the-original-mr-fuzzy' THEN 1 ELSE 0 END) AS mrfuzzy_made_it,
       MAX(CASE WHEN p.pageview_url = '/cart' THEN 1 ELSE 0 END) AS cart_made_it,
       MAX(CASE WHEN p.pageview_url = '/shipping' THEN 1 ELSE 0 END) AS shipping_made_it,
       MAX(CASE WHEN p.pageview_url IN ('/billing', '/billing-2') THEN 1 ELSE 0 END) AS billing_made_it,
       MAX(CASE WHEN p.pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS thankyou_made_it
FROM website_sessions s
LEFT JOIN website_pageviews p ON p.website_session_id = s.website_session_id
GROUP BY 1
