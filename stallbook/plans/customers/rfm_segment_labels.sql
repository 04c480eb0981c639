-- uses: rfm_measures
SELECT
    *,
    ntile(5) OVER (ORDER BY recency DESC NULLS FIRST, customer_unique_id) AS recency_score,
    ntile(5) OVER (ORDER BY frequency, customer_unique_id) AS frequency_score,
    ntile(5) OVER (ORDER BY monetary NULLS FIRST, customer_unique_id) AS monetary_score,
    concat(recency_score, frequency_score, monetary_score) AS rfm_segment,
    CASE
        WHEN rfm_segment = '555' THEN 'Champions'
        WHEN rfm_segment IN ('155', '255') THEN 'At-Risk'
        WHEN rfm_segment = '511' THEN 'New'
        ELSE 'Other'
    END AS segment_label
FROM rfm_measures
WHERE customer_unique_id IS NOT NULL
