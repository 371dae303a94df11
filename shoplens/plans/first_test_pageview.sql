-- The lowest pageview id of the test lander.
SELECT MIN(website_pageview_id) AS first_test_pv FROM website_pageviews WHERE pageview_url = '/lander-1'
