-- Every distinct view of the products page.
SELECT DISTINCT website_session_id, website_pageview_id, created_at AS saw_product_page_at
FROM website_pageviews
WHERE pageview_url = '/products'
