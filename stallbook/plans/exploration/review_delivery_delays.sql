-- uses: timed_orders
SELECT
    order_id,
    review_score,
    CAST(floor(epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400) AS INTEGER) AS delivery_delay,
    if(delivery_delay > 0, 'Delayed', 'On-Time or Early') AS delivery_timeliness
FROM timed_orders JOIN raw_reviews USING (order_id)
