-- uses: dim_orders, reviews_per_order
WITH scored AS (
    SELECT floor(epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400) AS delay, mean_score AS score
    FROM dim_orders JOIN reviews_per_order USING (order_id)
    WHERE delay IS NOT NULL AND score IS NOT NULL
), ranked AS (
    SELECT
        *,
        rank() OVER (ORDER BY delay) + (count(*) OVER (PARTITION BY delay) - 1) / 2 AS delay_rank,
        rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS score_rank
    FROM scored
)
SELECT
    count(*) AS order_count,
    if(min(delay) < max(delay) AND min(score) < max(score), corr(score, delay), NULL) AS pearson,
    if(min(delay) < max(delay) AND min(score) < max(score), corr(score_rank, delay_rank), NULL) AS spearman,
    if(min(delay) < max(delay), regr_slope(score, delay), NULL) AS slope,
    if(min(delay) < max(delay), regr_intercept(score, delay), NULL) AS intercept
FROM ranked
