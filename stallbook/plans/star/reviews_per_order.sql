SELECT
    order_id,
    count(review_score) AS review_count,
    avg(review_score) AS mean_score,
    CAST(coalesce(trunc(avg(review_score)), 0) AS INTEGER) AS stored_score
FROM raw_reviews
WHERE order_id IS NOT NULL
GROUP BY order_id
