-- Visitors by the month of their first visit, followed month by month.
WITH visitors AS (
    SELECT user_id, date_trunc('month', min(created_at)) AS cohort FROM website_sessions GROUP BY user_id
),
seen AS (
    SELECT user_id, date_trunc('month', created_at) AS m, 1 AS visit, 0 AS n, 0 AS usd FROM website_sessions
    UNION ALL
    SELECT user_id, date_trunc('month', created_at), 0, 1, price_usd FROM shop_orders
),
totals AS (
    SELECT cohort, date_diff('month', cohort, m) AS months_since,
           count(DISTINCT CASE WHEN visit = 1 THEN user_id END) AS active_visitors, sum(n) AS orders, sum(usd) AS revenue
    FROM seen JOIN visitors USING (user_id)
    WHERE m >= cohort
    GROUP BY ALL
),
sizes AS (SELECT cohort, count(*) AS cohort_visitors FROM visitors GROUP BY cohort),
to_date AS (
    SELECT *, CAST(sum(revenue) OVER (PARTITION BY cohort ORDER BY months_since) * 100 AS HUGEINT) AS cents FROM totals
)
SELECT CAST(year(cohort) AS INTEGER) AS cohort_yr, CAST(month(cohort) AS INTEGER) AS cohort_mth, months_since,
       cohort_visitors, active_visitors, orders, revenue,
       ((2 * cents * 10000 + cohort_visitors) // (2 * cohort_visitors)) / 1000000.0 AS revenue_per_visitor
FROM to_date JOIN sizes USING (cohort)
