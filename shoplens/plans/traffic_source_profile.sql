-- Sessions before the cutoff per exact combination of source, campaign and referer.
SELECT utm_source, utm_campaign, http_referer, COUNT(DISTINCT website_session_id) AS sessions
FROM website_sessions
WHERE created_at < TIMESTAMP '2012-11-27 00:00:00'
GROUP BY ALL
