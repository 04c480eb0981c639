-- uses: delivered_records
SELECT
    line_id,
    order_id,
    customer_id,
    order_status,
    CASE
        WHEN regexp_full_match(COLUMNS('.*_(timestamp|at|date)$'), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND NOT starts_with(COLUMNS('.*_(timestamp|at|date)$'), '0000')
        THEN try_strptime(COLUMNS('.*_(timestamp|at|date)$'), '%Y-%m-%d %H:%M:%S')
    END AS "\0"
FROM (
    SELECT
        line_id,
        record['order_id'] AS order_id,
        record['customer_id'] AS customer_id,
        record['order_status'] AS order_status,
        record['order_purchase_timestamp'] AS order_purchase_timestamp,
        record['order_approved_at'] AS order_approved_at,
        record['order_delivered_carrier_date'] AS order_delivered_carrier_date,
        record['order_delivered_customer_date'] AS order_delivered_customer_date,
        record['order_estimated_delivery_date'] AS order_estimated_delivery_date
    FROM delivered_records
    WHERE feed = 'orders'
)
