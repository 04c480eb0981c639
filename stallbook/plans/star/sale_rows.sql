-- Every match of an order line, a customer row and an item row.
-- uses: timed_orders
SELECT
    * REPLACE (left(customer_state, 2) AS customer_state),
    price + freight_value AS amount,
    CAST(order_purchase_timestamp AS DATE) AS purchase_date,
    CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month
FROM timed_orders
JOIN raw_customers USING (customer_id)
JOIN raw_order_items USING (order_id)
