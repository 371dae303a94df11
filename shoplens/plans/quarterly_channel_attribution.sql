-- Orders by the channel of the buyer's first visit and of the last one before the order.
WITH visits AS (
    SELECT user_id, created_at, website_session_id,
           CASE WHEN utm_source = 'gsearch' AND utm_campaign = 'nonbrand' THEN 'gsearch_nonbrand'
                WHEN utm_source = 'bsearch' AND utm_campaign = 'nonbrand' THEN 'bsearch_nonbrand'
                WHEN utm_campaign = 'brand' THEN 'brand_search'
                WHEN utm_source IS NULL AND http_referer IS NOT NULL THEN 'organic_search'
                WHEN utm_source IS NULL THEN 'direct_type_in'
                ELSE 'other' END AS channel
    FROM website_sessions
),
pairs AS (
    SELECT o.order_id, o.created_at, o.price_usd, v.channel,
           row_number() OVER (PARTITION BY o.order_id ORDER BY v.created_at, v.website_session_id) AS from_first,
           row_number() OVER (PARTITION BY o.order_id ORDER BY v.created_at DESC, v.website_session_id DESC) AS from_last
    FROM shop_orders o
    LEFT JOIN visits v ON v.user_id = o.user_id AND v.created_at <= o.created_at
),
credit AS (
    SELECT created_at, coalesce(channel, 'none') AS channel, 1 AS f, price_usd AS f_usd, 0 AS l, 0 AS l_usd FROM pairs WHERE from_first = 1
    UNION ALL
    SELECT created_at, coalesce(channel, 'none'), 0, 0, 1, price_usd FROM pairs WHERE from_last = 1
)
SELECT CAST(year(created_at) AS INTEGER) AS yr, CAST(quarter(created_at) AS INTEGER) AS qtr, channel,
       sum(f) AS first_touch_orders, sum(f_usd) AS first_touch_revenue,
       sum(l) AS last_touch_orders, sum(l_usd) AS last_touch_revenue
FROM credit
GROUP BY ALL
