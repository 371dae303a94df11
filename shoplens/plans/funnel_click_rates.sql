-- Landing-test click rates per segment; the last three steps repeat the cart flag.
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
, c AS (
    SELECT CASE WHEN saw_homepage = 1 THEN 'saw_homepage'
                WHEN saw_custom_lander = 1 THEN 'saw_custom_lander'
                ELSE 'uh oh ... check logic' END AS segment,
           COUNT(DISTINCT website_session_id) AS sessions,
           CAST(SUM(product_made_it) AS BIGINT) AS to_products,
           CAST(SUM(mrfuzzy_made_it) AS BIGINT) AS to_mrfuzzy,
           CAST(SUM(cart_made_it) AS BIGINT) AS to_cart,
           CAST(SUM(shipping_made_it) AS BIGINT) AS to_shipping,
           CAST(SUM(billing_made_it) AS BIGINT) AS to_billing,
           CAST(SUM(thankyou_made_it) AS BIGINT) AS to_thankyou
    FROM f
    GROUP BY 1
)
SELECT segment, sessions,
       ((2 * to_products * 10000 + sessions) // (2 * NULLIF(sessions, 0))) / 10000.0 AS lander_click_rate,
       ((2 * to_mrfuzzy * 10000 + to_products) // (2 * NULLIF(to_products, 0))) / 10000.0 AS product_click_rate,
       ((2 * to_cart * 10000 + to_mrfuzzy) // (2 * NULLIF(to_mrfuzzy, 0))) / 10000.0 AS mrfuzzy_click_rate,
       ((2 * to_shipping * 10000 + to_cart) // (2 * NULLIF(to_cart, 0))) / 10000.0 AS cart_click_rate,
       ((2 * to_billing * 10000 + to_shipping) // (2 * NULLIF(to_shipping, 0))) / 10000.0 AS shipping_click_rate,
       ((2 * to_thankyou * 10000 + to_billing) // (2 * NULLIF(to_billing, 0))) / 10000.0 AS billing_click_rate
FROM c
