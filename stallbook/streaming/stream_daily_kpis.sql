-- uses: sale_rows
SELECT
    purchase_date,
    sum(amount) AS revenue,
    count(DISTINCT order_id) AS total_orders,
    CAST(revenue AS DOUBLE) / total_orders AS average_order_value
FROM sale_rows
WHERE purchase_date IS NOT NULL
GROUP BY purchase_date
