-- Every session with channel flags, landing page, reached steps, orders and revenue.
WITH firsts AS (
    SELECT website_session_id, MIN(website_pageview_id) AS first_id
    FROM website_pageviews WHERE website_session_id IS NOT NULL GROUP BY 1
), landing AS (
    SELECT DISTINCT f.website_session_id, p.pageview_url AS landing_page
    FROM firsts f JOIN website_pageviews p ON p.website_pageview_id = f.first_id
), steps AS (
    SELECT website_session_id,
           MAX(CASE WHEN pageview_url = '/products' THEN 1 ELSE 0 END) AS product_made_it,
           MAX(CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END) AS cart_made_it,
           MAX(CASE WHEN pageview_url IN ('/billing', '/billing-2') THEN 1 ELSE 0 END) AS billing_made_it,
           MAX(CASE WHEN pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS thankyou_made_it
    FROM website_pageviews GROUP BY 1
), o AS (
    SELECT website_session_id, COUNT(DISTINCT order_id) AS orders, SUM(price_usd) AS revenue
    FROM shop_orders GROUP BY 1
)
SELECT s.website_session_id, s.created_at, s.utm_source, s.utm_campaign, s.http_referer, s.device_type,
       coalesce(s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand', false) AS gsearch_nonbrand,
       coalesce(s.utm_source = 'bsearch' AND s.utm_campaign = 'nonbrand', false) AS bsearch_nonbrand,
       coalesce(s.utm_campaign = 'brand', false) AS brand_search,
       (s.utm_source IS NULL AND s.http_referer IS NOT NULL) AS organic_search,
       (s.utm_source IS NULL AND s.http_referer IS NULL) AS direct_type_in,
       l.landing_page,
       coalesce(st.product_made_it, 0) AS product_made_it,
       coalesce(st.cart_made_it, 0) AS cart_made_it,
       coalesce(st.billing_made_it, 0) AS billing_made_it,
       coalesce(st.thankyou_made_it, 0) AS thankyou_made_it,
       coalesce(o.orders, 0) AS orders,
       o.revenue
FROM website_sessions s
LEFT JOIN landing l ON l.website_session_id = s.website_session_id
LEFT JOIN steps st ON st.website_session_id = s.website_session_id
LEFT JOIN o ON o.website_session_id = s.website_session_id
