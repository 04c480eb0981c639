-- uses: customer_rfm_refresh
SELECT
    customer_unique_id,
    rfm_segment,
    CAST(sum(recency) AS BIGINT) AS recency,
    CAST(sum(frequency) AS BIGINT) AS frequency,
    sum(monetary) AS monetary,
    CAST(sum(COLUMNS('.*_score')) AS BIGINT) AS "\0"
FROM customer_rfm_refresh
WHERE rfm_segment IN ('114', '555')
GROUP BY customer_unique_id, rfm_segment
