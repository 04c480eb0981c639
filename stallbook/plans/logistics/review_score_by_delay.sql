-- uses: dim_orders, reviews_per_order
SELECT
    CAST(3 * floor(date_diff('second', order_estimated_delivery_date, order_delivered_customer_date) / (3 * 86400))
        AS INTEGER) AS days_late_from,
    count(*) AS order_count,
    avg(mean_score) AS mean_review,
    avg(CAST(mean_score <= 2 AS INTEGER)) AS poor_review_share
FROM dim_orders JOIN reviews_per_order USING (order_id)
WHERE mean_score IS NOT NULL
GROUP BY days_late_from
