-- Quarterly conversion rate (distinct orders over distinct sessions) per marketing channel, sorted.
WITH c AS (
    SELECT CAST(year(s.created_at) AS INTEGER) AS yr, CAST(quarter(s.created_at) AS INTEGER) AS qtr,
           COUNT(DISTINCT CASE WHEN s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand' THEN s.website_session_id END) AS gn_s,
           COUNT(DISTINCT CASE WHEN s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand' THEN o.order_id END) AS gn_o,
           COUNT(DISTINCT CASE WHEN s.utm_source = 'bsearch' AND s.utm_campaign = 'nonbrand' THEN s.website_session_id END) AS bn_s,
           COUNT(DISTINCT CASE WHEN s.utm_source = 'bsearch' AND s.utm_campaign = 'nonbrand' THEN o.order_id END) AS bn_o,
           COUNT(DISTINCT CASE WHEN s.utm_campaign = 'brand' THEN s.website_session_id END) AS br_s,
           COUNT(DISTINCT CASE WHEN s.utm_campaign = 'brand' THEN o.order_id END) AS br_o,
           COUNT(DISTINCT CASE WHEN s.utm_source IS NULL AND s.http_referer IS NOT NULL THEN s.website_session_id END) AS os_s,
           COUNT(DISTINCT CASE WHEN s.utm_source IS NULL AND s.http_referer IS NOT NULL THEN o.order_id END) AS os_o,
           COUNT(DISTINCT CASE WHEN s.utm_source IS NULL AND s.http_referer IS NULL THEN s.website_session_id END) AS dt_s,
           COUNT(DISTINCT CASE WHEN s.utm_source IS NULL AND s.http_referer IS NULL THEN o.order_id END) AS dt_o
    FROM website_sessions s
    LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
    GROUP BY 1, 2
)
SELECT yr, qtr,
       ((2 * gn_o * 10000 + gn_s) // (2 * NULLIF(gn_s, 0))) / 10000.0 AS gsearch_nonbrand_conv_rate,
       ((2 * bn_o * 10000 + bn_s) // (2 * NULLIF(bn_s, 0))) / 10000.0 AS bsearch_nonbrand_conv_rate,
       ((2 * br_o * 10000 + br_s) // (2 * NULLIF(br_s, 0))) / 10000.0 AS brand_search_conv_rate,
       ((2 * os_o * 10000 + os_s) // (2 * NULLIF(os_s, 0))) / 10000.0 AS organic_search_conv_rate,
       ((2 * dt_o * 10000 + dt_s) // (2 * NULLIF(dt_s, 0))) / 10000.0 AS direct_type_in_conv_rate
FROM c
ORDER BY yr, qtr
