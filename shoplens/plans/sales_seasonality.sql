-- Monthly revenue against the centred average of 12 months, and the mean ratio per calendar month.
WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(created_at)), date_trunc('month', max(created_at)), INTERVAL 1 MONTH)) AS m
    FROM order_items
),
months AS (
    SELECT m, coalesce(sum(price_usd), 0) AS revenue
    FROM calendar LEFT JOIN order_items ON date_trunc('month', created_at) = m
    GROUP BY m
),
trends AS (
    SELECT a.m, a.revenue,
           CASE WHEN count(b.m) = 13
                THEN sum(CAST(b.revenue AS DOUBLE) * CASE WHEN abs(date_diff('month', a.m, b.m)) = 6 THEN 0.5 ELSE 1 END) / 12 END AS trend
    FROM months a JOIN months b ON abs(date_diff('month', a.m, b.m)) <= 6
    GROUP BY a.m, a.revenue
),
ratios AS (SELECT *, CAST(revenue AS DOUBLE) / nullif(trend, 0) AS seasonal_ratio FROM trends)
SELECT CAST(year(m) AS INTEGER) AS yr, CAST(month(m) AS INTEGER) AS mth, revenue, trend, seasonal_ratio,
       avg(seasonal_ratio) OVER (PARTITION BY month(m)) AS seasonal_index
FROM ratios
