-- uses: dim_orders, order_timelines
SELECT
    delivery_timeline,
    if(order_delivered_customer_date >= order_estimated_delivery_date + INTERVAL 24 HOUR, 'Delayed', 'On-Time or Early')
        AS delivery_timeliness,
    count(*) AS order_count
FROM dim_orders JOIN order_timelines USING (order_id)
GROUP BY ALL
