-- Recency, frequency and monetary value per customer, the unknown one included.
-- uses: sale_rows
SELECT
    customer_unique_id,
    CAST(date_diff('day', max(purchase_date), max(max(purchase_date)) OVER ()) AS INTEGER) AS recency,
    count(DISTINCT order_id) AS frequency,
    sum(amount) AS monetary
FROM sale_rows
GROUP BY customer_unique_id
