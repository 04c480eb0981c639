-- uses: sales_by_load, rfm_measures
SELECT rfm_measures.*, change_type
FROM rfm_measures
JOIN (
    SELECT
        customer_unique_id,
        CASE WHEN bool_and(in_first_load) THEN 'kept' WHEN bool_or(in_first_load) THEN 'updated' ELSE 'inserted' END
            AS change_type
    FROM sales_by_load
    GROUP BY customer_unique_id
) USING (customer_unique_id)
