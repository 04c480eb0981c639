-- uses: sale_rows
WITH pairs AS (
    SELECT
        seller_id,
        customer_unique_id,
        CAST(date_diff('day', max(purchase_date), max(max(purchase_date)) OVER ()) AS INTEGER) AS recency,
        count(DISTINCT order_id) AS frequency,
        sum(amount) AS monetary
    FROM sale_rows
    GROUP BY seller_id, customer_unique_id
)
SELECT
    *,
    ntile(5) OVER (PARTITION BY seller_id ORDER BY recency NULLS LAST, customer_unique_id) AS recency_score,
    ntile(5) OVER (PARTITION BY seller_id ORDER BY frequency DESC, customer_unique_id) AS frequency_score,
    ntile(5) OVER (PARTITION BY seller_id ORDER BY monetary DESC NULLS FIRST, customer_unique_id) AS monetary_score,
    concat(recency_score, frequency_score, monetary_score) AS rfm_segment
FROM pairs
WHERE seller_id IS NOT NULL AND customer_unique_id IS NOT NULL
