-- uses: dim_orders
SELECT *, date_diff('second', step_time, earlier_step_time) AS seconds_too_early
FROM (
    SELECT order_id, 'order_approved_at', order_approved_at, order_purchase_timestamp FROM dim_orders
    UNION ALL
    SELECT order_id, 'order_delivered_carrier_date', order_delivered_carrier_date,
        greatest(order_purchase_timestamp, order_approved_at)
    FROM dim_orders
    UNION ALL
    SELECT order_id, 'order_delivered_customer_date', order_delivered_customer_date,
        greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date)
    FROM dim_orders
) AS steps(order_id, step, step_time, earlier_step_time)
WHERE step_time < earlier_step_time
