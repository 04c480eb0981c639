-- uses: rfm_segment_labels
SELECT measure, score, count(*) AS customer_count, min(value) AS lowest, max(value) AS highest
FROM (
    SELECT 'recency' AS measure, recency_score AS score, CAST(recency AS DECIMAL(38, 2)) AS value FROM rfm_segment_labels
    UNION ALL SELECT 'frequency', frequency_score, frequency FROM rfm_segment_labels
    UNION ALL SELECT 'monetary', monetary_score, monetary FROM rfm_segment_labels
)
GROUP BY measure, score
