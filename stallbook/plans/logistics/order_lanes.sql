-- Each order with a purchase, a delivery and a promise, once per route that it travels.
-- uses: dim_orders
SELECT *
FROM (
    SELECT DISTINCT
        order_id,
        left(seller_state, 2) AS seller_state,
        left(customer_state, 2) AS customer_state,
        order_purchase_timestamp AS purchased,
        order_delivered_carrier_date AS shipped,
        order_delivered_customer_date AS delivered,
        order_estimated_delivery_date AS promised
    FROM dim_orders
    JOIN raw_customers USING (customer_id)
    JOIN raw_order_items USING (order_id)
    JOIN raw_sellers USING (seller_id)
)
WHERE COLUMNS(* EXCLUDE (shipped)) IS NOT NULL
