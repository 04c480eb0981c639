-- uses: rfm_scores, dim_customers
SELECT * EXCLUDE (customer_zip_code_prefix), concat(recency_score, frequency_score, monetary_score) AS rfm_segment
FROM dim_customers JOIN rfm_scores USING (customer_unique_id)
