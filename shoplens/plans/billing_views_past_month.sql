-- Distinct billing-page views from 2012-10-27 to 2012-11-27 00:00:00, both ends inclusive.
SELECT COUNT(DISTINCT website_pageview_id) AS billing_sessions_past_month
FROM website_pageviews
WHERE pageview_url IN ('/billing', '/billing-2')
  AND website_session_id IS NOT NULL
  AND created_at BETWEEN TIMESTAMP '2012-10-27 00:00:00' AND TIMESTAMP '2012-11-27 00:00:00'
