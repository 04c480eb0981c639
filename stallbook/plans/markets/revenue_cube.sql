-- uses: sale_rows, dim_products
SELECT
    CAST(grouping(product_category_name, customer_state, purchase_month) AS INTEGER) AS summed_over,
    product_category_name,
    customer_state,
    purchase_month,
    sum(amount) AS revenue,
    count(DISTINCT order_id) AS total_orders,
    CAST(revenue AS DOUBLE) / total_orders AS average_order_value
FROM sale_rows LEFT JOIN dim_products USING (product_id)
GROUP BY CUBE (product_category_name, customer_state, purchase_month)
HAVING count(*) > 0
