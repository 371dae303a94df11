-- Monthly sessions reaching each funnel step, per landing page.
WITH firsts AS (
    SELECT website_session_id, MIN(website_pageview_id) AS first_id
    FROM website_pageviews WHERE website_session_id IS NOT NULL GROUP BY 1
), landing AS (
    SELECT DISTINCT f.website_session_id, p.pageview_url AS landing_page
    FROM firsts f JOIN website_pageviews p ON p.website_pageview_id = f.first_id
), steps AS (
    SELECT website_session_id,
           MAX(CASE WHEN pageview_url = '/products' THEN 1 ELSE 0 END) AS p1,
           MAX(CASE WHEN pageview_url IN ('/the-original-mr-fuzzy', '/the-heart-bear', '/the-party-panda',
                                          '/the-pocket-bear') THEN 1 ELSE 0 END) AS p2,
           MAX(CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END) AS p3,
           MAX(CASE WHEN pageview_url = '/shipping' THEN 1 ELSE 0 END) AS p4,
           MAX(CASE WHEN pageview_url IN ('/billing', '/billing-2') THEN 1 ELSE 0 END) AS p5,
           MAX(CASE WHEN pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS p6
    FROM website_pageviews WHERE website_session_id IS NOT NULL GROUP BY 1
), c AS (
    SELECT CAST(year(s.created_at) AS INTEGER) AS yr, CAST(month(s.created_at) AS INTEGER) AS mth, l.landing_page,
           COUNT(DISTINCT s.website_session_id) AS sessions,
           CAST(SUM(p1) AS BIGINT) AS to_products, CAST(SUM(p2) AS BIGINT) AS to_product_page,
           CAST(SUM(p3) AS BIGINT) AS to_cart, CAST(SUM(p4) AS BIGINT) AS to_shipping,
           CAST(SUM(p5) AS BIGINT) AS to_billing, CAST(SUM(p6) AS BIGINT) AS to_thankyou
    FROM website_sessions s
    JOIN landing l ON l.website_session_id = s.website_session_id
    JOIN steps st ON st.website_session_id = s.website_session_id
    GROUP BY 1, 2, 3
)
SELECT * FROM c
