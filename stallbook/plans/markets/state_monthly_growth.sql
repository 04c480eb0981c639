-- uses: sale_rows
WITH months AS (
    SELECT
        customer_state,
        purchase_month,
        sum(amount) AS revenue,
        count(DISTINCT order_id) AS total_orders,
        CAST(revenue AS DOUBLE) / total_orders AS average_order_value
    FROM sale_rows
    WHERE purchase_month IS NOT NULL
    GROUP BY customer_state, purchase_month
)
SELECT
    this.*,
    previous.revenue AS previous_revenue,
    CAST(this.revenue - previous.revenue AS DOUBLE) / nullif(previous.revenue, 0) AS growth
FROM months this
LEFT JOIN months previous
    ON previous.customer_state IS NOT DISTINCT FROM this.customer_state
    AND previous.purchase_month + INTERVAL 1 MONTH = this.purchase_month
