-- Every order line with its times parsed.
SELECT
    line_no,
    order_id,
    customer_id,
    order_status,
    CASE
        WHEN regexp_full_match(COLUMNS('.*_(timestamp|at|date)$'), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND NOT starts_with(COLUMNS('.*_(timestamp|at|date)$'), '0000')
        THEN try_strptime(COLUMNS('.*_(timestamp|at|date)$'), '%Y-%m-%d %H:%M:%S')
    END AS "\0"
FROM raw_orders
