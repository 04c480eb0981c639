-- uses: order_timelines
SELECT CAST(date_trunc('week', created) AS DATE) AS week_start, delivery_timeline, count(*) AS review_count,
    avg(review_score) AS mean_score
FROM (SELECT DISTINCT *, try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') AS created FROM raw_reviews)
JOIN order_timelines USING (order_id)
WHERE review_score IS NOT NULL AND CAST(created AS VARCHAR) = review_creation_date AND isfinite(created)
GROUP BY week_start, delivery_timeline
