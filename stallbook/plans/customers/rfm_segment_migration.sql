-- uses: sale_rows, rfm_segment_labels
WITH earlier AS (
    SELECT
        customer_unique_id,
        concat(
            ntile(5) OVER (ORDER BY max(purchase_date), customer_unique_id),
            ntile(5) OVER (ORDER BY count(DISTINCT order_id), customer_unique_id),
            ntile(5) OVER (ORDER BY sum(amount) NULLS FIRST, customer_unique_id)
        ) AS segment
    FROM sale_rows
    WHERE customer_unique_id IS NOT NULL AND purchase_date <= (SELECT max(purchase_date) - 90 FROM sale_rows)
    GROUP BY customer_unique_id
)
SELECT coalesce(segment, 'none') AS from_segment, rfm_segment AS to_segment, count(*) AS customer_count
FROM rfm_segment_labels LEFT JOIN earlier USING (customer_unique_id)
GROUP BY ALL
