-- Per page and month: sessions that viewed it, those with any later view, their orders and rates.
-- "Any later view" compares with the session's highest view id.
WITH pv AS (
    SELECT DISTINCT website_session_id, website_pageview_id, pageview_url, created_at
    FROM website_pageviews WHERE website_session_id IS NOT NULL
), last_view AS (
    SELECT website_session_id, MAX(website_pageview_id) AS last_id FROM pv GROUP BY 1
), m AS (
    SELECT pv.pageview_url, CAST(year(pv.created_at) AS INTEGER) AS yr, CAST(month(pv.created_at) AS INTEGER) AS mth,
           COUNT(DISTINCT pv.website_session_id) AS sessions_to_page,
           COUNT(DISTINCT CASE WHEN l.last_id > pv.website_pageview_id THEN pv.website_session_id END)
               AS clicked_to_next_page
    FROM pv JOIN last_view l ON l.website_session_id = pv.website_session_id
    GROUP BY 1, 2, 3
), per_session AS (
    SELECT DISTINCT pageview_url, CAST(year(created_at) AS INTEGER) AS yr, CAST(month(created_at) AS INTEGER) AS mth,
           website_session_id
    FROM pv
), o AS (
    SELECT ps.pageview_url, ps.yr, ps.mth, COUNT(DISTINCT so.order_id) AS orders
    FROM per_session ps JOIN shop_orders so ON so.website_session_id = ps.website_session_id
    GROUP BY 1, 2, 3
)
SELECT m.pageview_url, m.yr, m.mth, m.sessions_to_page, m.clicked_to_next_page,
       ((2 * m.clicked_to_next_page * 10000 + m.sessions_to_page) // (2 * m.sessions_to_page)) / 10000.0
           AS clickthrough_rate,
       coalesce(o.orders, 0) AS orders,
       ((2 * coalesce(o.orders, 0) * 10000 + m.sessions_to_page) // (2 * m.sessions_to_page)) / 10000.0
           AS page_to_order_rate
FROM m LEFT JOIN o USING (pageview_url, yr, mth)
