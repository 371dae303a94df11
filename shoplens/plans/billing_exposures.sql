-- Each distinct billing-page view after 2012-11-10 (the original window, both ends '>'),
-- with each of its session's orders.
WITH pv AS (
    SELECT DISTINCT website_pageview_id, website_session_id, pageview_url
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2')
      AND created_at > TIMESTAMP '2012-09-10 00:00:00' AND created_at > TIMESTAMP '2012-11-10 00:00:00'
)
SELECT pv.website_session_id, pv.pageview_url AS billing_version_seen, o.order_id, o.price_usd
FROM pv LEFT JOIN shop_orders o ON o.website_session_id = pv.website_session_id
