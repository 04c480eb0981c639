-- uses: rfm_scores
SELECT
    'Top RFM Customers' AS analysis_type,
    CAST(row_number() OVER (
        ORDER BY (monetary_score, frequency_score, recency_score) DESC, customer_unique_id NULLS LAST
    ) AS INTEGER) AS row_no,
    *
FROM rfm_scores
QUALIFY row_no <= 10
