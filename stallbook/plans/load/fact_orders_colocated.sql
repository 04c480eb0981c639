-- uses: sale_rows, dim_orders
SELECT
    purchase_month,
    dim_orders.order_status,
    count(*) AS item_rows,
    count(DISTINCT order_id) AS total_orders,
    sum(amount) AS revenue
FROM sale_rows JOIN dim_orders USING (order_id)
GROUP BY ALL
