-- uses: sale_rows, customer_identity_groups
SELECT
    *,
    concat(recency_score, frequency_score, monetary_score) AS rfm_segment,
    CASE
        WHEN rfm_segment = '555' THEN 'Champions'
        WHEN rfm_segment IN ('155', '255') THEN 'At-Risk'
        WHEN rfm_segment = '511' THEN 'New'
        ELSE 'Other'
    END AS segment_label
FROM (
    SELECT
        group_id,
        CAST((SELECT max(purchase_date) FROM sale_rows) - max(purchase_date) AS INTEGER) AS recency,
        count(DISTINCT order_id) AS frequency,
        sum(amount) AS monetary,
        ntile(5) OVER (ORDER BY max(purchase_date) NULLS FIRST, group_id) AS recency_score,
        ntile(5) OVER (ORDER BY frequency, group_id) AS frequency_score,
        ntile(5) OVER (ORDER BY monetary NULLS FIRST, group_id) AS monetary_score
    FROM (
        SELECT group_id, order_id, CAST(order_purchase_timestamp AS DATE) AS purchase_date, price + freight_value AS amount
        FROM (SELECT DISTINCT customer_id, group_id FROM raw_customers JOIN customer_identity_groups USING (customer_unique_id))
        JOIN timed_orders USING (customer_id)
        JOIN raw_order_items USING (order_id)
    )
    GROUP BY group_id
)
