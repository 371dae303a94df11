-- Sessions that viewed the cart and whose visitor has no order from then on.
WITH seen AS (
    SELECT website_session_id, min(created_at) FILTER (pageview_url = '/cart') AS cart_at,
           bool_or(pageview_url IN ('/billing', '/billing-2')) AS billing, bool_or(pageview_url = '/shipping') AS shipping,
           arg_max(pageview_url, website_pageview_id) FILTER (
               pageview_url IN ('/the-original-mr-fuzzy', '/the-heart-bear', '/the-party-panda', '/the-pocket-bear')
           ) AS product_page
    FROM website_pageviews GROUP BY website_session_id
)
SELECT website_session_id, s.user_id, cart_at,
       CASE WHEN billing THEN 'billing' WHEN shipping THEN 'shipping' ELSE 'cart' END AS furthest_step, product_page
FROM website_sessions s JOIN seen USING (website_session_id)
WHERE cart_at IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = s.user_id AND o.created_at >= cart_at)
