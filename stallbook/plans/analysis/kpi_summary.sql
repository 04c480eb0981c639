-- uses: sale_rows
SELECT
    'KPIs' AS analysis_type,
    sum(amount) AS total_revenue,
    count(DISTINCT order_id) AS total_orders,
    CAST(total_revenue AS DOUBLE) / total_orders AS average_order_value
FROM sale_rows
