-- uses: timed_orders
SELECT
    order_id,
    line_no AS last_line_no,
    order_status,
    CASE order_delivered_customer_date > order_estimated_delivery_date
        WHEN true THEN 'Delayed' WHEN false THEN 'On-Time or Early' ELSE 'In Transit'
    END AS delivery_timeline,
    count(*) OVER (PARTITION BY order_id) AS line_count
FROM timed_orders
QUALIFY line_no = max(line_no) OVER (PARTITION BY order_id)
