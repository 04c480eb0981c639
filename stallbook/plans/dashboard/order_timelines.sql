-- Each order's delivery timeline by the dashboards' rule.
-- uses: dim_orders
SELECT
    order_id,
    CASE order_delivered_customer_date > order_estimated_delivery_date
        WHEN true THEN 'Delayed' WHEN false THEN 'On-Time or Early' ELSE 'In Transit'
    END AS delivery_timeline
FROM dim_orders
