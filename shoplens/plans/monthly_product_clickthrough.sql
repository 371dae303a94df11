-- Monthly product-page sessions, those with any later view, their orders and both rates.
-- "Any later view" compares with the session's highest view id.
WITH pv AS (
    SELECT DISTINCT website_session_id, website_pageview_id, created_at AS saw_product_page_at
    FROM website_pageviews
    WHERE pageview_url = '/products'
), last_view AS (
    SELECT website_session_id, MAX(website_pageview_id) AS last_id
    FROM website_pageviews
    GROUP BY 1
), m AS (
    SELECT CAST(year(pv.saw_product_page_at) AS INTEGER) AS yr,
           CAST(month(pv.saw_product_page_at) AS INTEGER) AS mth,
           COUNT(DISTINCT pv.website_session_id) AS sessions_to_product,
           COUNT(DISTINCT CASE WHEN l.last_id > pv.website_pageview_id THEN pv.website_session_id END)
               AS clicked_to_next_page,
           COUNT(DISTINCT o.order_id) AS orders
    FROM pv
    LEFT JOIN last_view l ON l.website_session_id = pv.website_session_id
    LEFT JOIN shop_orders o ON o.website_session_id = pv.website_session_id
    GROUP BY 1, 2
)
SELECT yr, mth, sessions_to_product, clicked_to_next_page,
       ((2 * clicked_to_next_page * 10000 + sessions_to_product) // (2 * NULLIF(sessions_to_product, 0)))
           / 10000.0 AS clickthrough_rate,
       orders,
       ((2 * orders * 10000 + sessions_to_product) // (2 * NULLIF(sessions_to_product, 0)))
           / 10000.0 AS prod_to_order_rate
FROM m
