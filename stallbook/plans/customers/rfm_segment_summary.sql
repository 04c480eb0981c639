-- uses: rfm_segment_labels
SELECT
    rfm_segment,
    segment_label,
    count(*) AS customer_count,
    CAST(coalesce(sum(monetary), 0) AS DECIMAL(38, 2)) AS revenue,
    CAST(revenue AS DOUBLE) / nullif(sum(sum(monetary)) OVER (), 0) AS revenue_share,
    avg(recency) AS mean_recency,
    avg(frequency) AS mean_frequency
FROM rfm_segment_labels
GROUP BY rfm_segment, segment_label
