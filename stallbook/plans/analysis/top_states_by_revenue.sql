-- uses: sale_rows, dim_customers
SELECT
    'Sales by State' AS analysis_type,
    CAST(row_number() OVER (ORDER BY sum(amount) DESC NULLS FIRST, dim_customers.customer_state) AS INTEGER) AS row_no,
    dim_customers.customer_state,
    sum(amount) AS total_revenue
FROM sale_rows JOIN dim_customers USING (customer_unique_id)
GROUP BY dim_customers.customer_state
QUALIFY row_no <= 10
