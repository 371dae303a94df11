-- Tags and paths in one spelling: rows per value, and how many were spelled otherwise.
WITH texts AS (
    SELECT 'utm_source' AS column_name, utm_source AS was FROM website_sessions
    UNION ALL SELECT 'utm_campaign', utm_campaign FROM website_sessions
    UNION ALL SELECT 'device_type', device_type FROM website_sessions
    UNION ALL SELECT 'pageview_url', pageview_url FROM (SELECT DISTINCT website_pageview_id, pageview_url FROM website_pageviews)
),
plain AS (
    SELECT column_name, was,
           translate(was, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS low
    FROM texts
    WHERE was IS NOT NULL
),
named AS (
    SELECT column_name, was,
           CASE WHEN column_name <> 'pageview_url' THEN trim(low, ' ')
                ELSE coalesce(nullif(rtrim(trim(split_part(low, '?', 1), ' '), '/ '), ''), '/') END AS value
    FROM plain
)
SELECT column_name, value, count(*) AS rows, count(*) FILTER (WHERE value <> was) AS changed_rows
FROM named
GROUP BY ALL
