-- Monthly gsearch nonbrand sessions and orders before the cutoff by device.
SELECT CAST(year(s.created_at) AS INTEGER) AS yr, CAST(month(s.created_at) AS INTEGER) AS mth,
       COUNT(DISTINCT CASE WHEN s.device_type = 'desktop' THEN s.website_session_id END) AS desktop_sessions,
       COUNT(DISTINCT CASE WHEN s.device_type = 'desktop' THEN o.order_id END) AS desktop_orders,
       COUNT(DISTINCT CASE WHEN s.device_type = 'mobile' THEN s.website_session_id END) AS mobile_sessions,
       COUNT(DISTINCT CASE WHEN s.device_type = 'mobile' THEN o.order_id END) AS mobile_orders
FROM website_sessions s
LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
WHERE s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
  AND s.created_at < TIMESTAMP '2012-11-27 00:00:00'
GROUP BY 1, 2
