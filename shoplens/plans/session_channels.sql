-- One row per session with a never-NULL flag per marketing channel; channels may overlap.
SELECT website_session_id,
       coalesce(utm_source = 'gsearch' AND utm_campaign = 'nonbrand', false) AS gsearch_nonbrand,
       coalesce(utm_source = 'bsearch' AND utm_campaign = 'nonbrand', false) AS bsearch_nonbrand,
       coalesce(utm_campaign = 'brand', false) AS brand_search,
       (utm_source IS NULL AND http_referer IS NOT NULL) AS organic_search,
       (utm_source IS NULL AND http_referer IS NULL) AS direct_type_in
FROM website_sessions
