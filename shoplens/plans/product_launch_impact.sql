-- Monthly sessions, visits to the product's page, orders and revenue, before and after each product's launch.
WITH visits AS (
    SELECT DISTINCT website_session_id,
           CASE pageview_url WHEN '/the-original-mr-fuzzy' THEN 1 WHEN '/the-heart-bear' THEN 2
                             WHEN '/the-party-panda' THEN 3 WHEN '/the-pocket-bear' THEN 4 END AS product_id
    FROM website_pageviews
), placed AS (
    SELECT website_session_id, COUNT(*) AS orders, SUM(price_usd) AS revenue FROM shop_orders GROUP BY 1
), g AS (
    SELECT p.product_id, p.product_name,
           CAST(year(s.created_at) AS INTEGER) AS yr, CAST(month(s.created_at) AS INTEGER) AS mth,
           CASE WHEN s.created_at < p.created_at THEN 'before' ELSE 'after' END AS period,
           COUNT(*) AS sessions,
           CASE WHEN p.product_id <= 4 THEN COUNT(v.website_session_id) END AS sessions_to_product_page,
           CAST(COALESCE(SUM(o.orders), 0) AS BIGINT) AS orders,
           SUM(o.revenue) AS revenue,
           CAST(SUM(o.revenue) * 100 AS HUGEINT) AS cents
    FROM website_sessions s
    CROSS JOIN (SELECT DISTINCT product_id, product_name, created_at FROM products) p
    LEFT JOIN visits v ON v.website_session_id = s.website_session_id AND v.product_id = p.product_id
    LEFT JOIN placed o ON o.website_session_id = s.website_session_id
    GROUP BY 1, 2, 3, 4, 5
)
SELECT product_id, product_name, yr, mth, period, sessions, sessions_to_product_page, orders,
       ((2 * orders * 10000 + sessions) // (2 * sessions)) / 10000.0 AS conversion_rate,
       revenue,
       ((2 * cents * 10000 + sessions) // (2 * sessions)) / 1000000.0 AS revenue_per_session
FROM g
