-- Every session with its attributes, distinct orders (0 if none) and their revenue (NULL if none).
SELECT s.website_session_id, s.created_at, s.utm_source, s.utm_campaign, s.http_referer, s.device_type,
       COUNT(DISTINCT o.order_id) AS orders,
       SUM(o.price_usd) AS revenue
FROM website_sessions s
LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
GROUP BY ALL
