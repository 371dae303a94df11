-- For each product, the run of sale days with the most unusually high share of refunded items.
WITH days AS (
    SELECT product_id, CAST(created_at AS DATE) AS d, count(*) AS sold,
           count_if(order_item_id IN (SELECT order_item_id FROM order_item_refunds WHERE order_item_id IS NOT NULL)) AS refunded
    FROM order_items GROUP BY ALL
),
sums AS (
    SELECT *, sum(sold) OVER up_to AS sold_to, sum(refunded) OVER up_to AS refunded_to,
           sum(sold) OVER whole AS all_sold, sum(refunded) OVER whole AS all_refunded
    FROM days WINDOW up_to AS (PARTITION BY product_id ORDER BY d), whole AS (PARTITION BY product_id)
),
runs AS (
    SELECT a.product_id, a.d AS from_day, b.d AS to_day, a.all_sold, a.all_refunded,
           b.sold_to - a.sold_to + a.sold AS n, b.refunded_to - a.refunded_to + a.refunded AS k
    FROM sums a JOIN sums b ON a.product_id = b.product_id AND a.d <= b.d
),
scored AS (
    SELECT *, list_sum(list_transform(
        [[k, n, 1], [n - k, n, 1], [all_refunded - k, all_sold - n, 1], [all_sold - n - all_refunded + k, all_sold - n, 1],
         [all_refunded, all_sold, -1], [all_sold - all_refunded, all_sold, -1]],
        lambda x: CASE WHEN x[1] = 0 THEN 0 ELSE x[3] * x[1] * ln(CAST(x[1] AS DOUBLE) / x[2]) END)) AS score
    FROM runs WHERE n < all_sold AND k * (all_sold - n) > (all_refunded - k) * n
),
best AS (SELECT *, max(score) OVER (PARTITION BY product_id) AS highest FROM scored)
SELECT product_id, product_name, from_day, to_day, CAST(n AS BIGINT) AS items_sold, CAST(k AS BIGINT) AS items_refunded,
       (20000 * k + n) // (2 * n) / 10000 AS refund_rate,
       (20000 * (all_refunded - k) + all_sold - n) // (2 * (all_sold - n)) / 10000 AS usual_rate, score
FROM best LEFT JOIN products USING (product_id)
WHERE score >= highest - 0.000001
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY to_day - from_day, from_day) = 1
