-- uses: timed_orders
SELECT * EXCLUDE (line_no) REPLACE (left(order_status, 32) AS order_status)
FROM timed_orders
QUALIFY line_no = min(line_no) OVER (PARTITION BY order_id)
