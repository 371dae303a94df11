-- Quarterly volume; the quarter holding the last session is partial when the data ends
-- before midnight of that quarter's last calendar day.
WITH q AS (
    SELECT CAST(year(s.created_at) AS INTEGER) AS yr, CAST(quarter(s.created_at) AS INTEGER) AS qtr,
           COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders
    FROM website_sessions s
    LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
    GROUP BY 1, 2
), e AS (
    SELECT max(created_at) AS data_end FROM website_sessions
)
SELECT q.yr, q.qtr, q.sessions, q.orders,
       coalesce(q.yr = year(e.data_end) AND q.qtr = quarter(e.data_end)
                AND e.data_end < CAST(date_trunc('quarter', e.data_end) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS TIMESTAMP),
                false) AS is_partial
FROM q CROSS JOIN e
ORDER BY q.yr, q.qtr
