WITH cells AS (
    SELECT 'raw_orders' AS table_name, colname, value
    FROM raw_orders UNPIVOT (value FOR colname IN (COLUMNS('_(status|timestamp|at|date)$')))
    UNION ALL SELECT 'raw_reviews', colname, value
    FROM raw_reviews UNPIVOT (value FOR colname IN (review_creation_date, review_answer_timestamp))
    UNION ALL SELECT 'raw_customers', colname, value
    FROM raw_customers UNPIVOT (value FOR colname IN (customer_city, customer_state))
    UNION ALL SELECT 'raw_sellers', colname, value
    FROM raw_sellers UNPIVOT (value FOR colname IN (seller_city, seller_state))
    UNION ALL SELECT 'raw_payments', 'payment_type', payment_type FROM raw_payments
    UNION ALL SELECT 'raw_products', 'product_category_name', product_category_name FROM raw_products
), sized AS (
    SELECT
        *,
        CASE
            WHEN colname IN ('order_status', 'payment_type') THEN 32
            WHEN colname IN ('customer_city', 'seller_city', 'product_category_name') THEN 256
            WHEN colname IN ('customer_state', 'seller_state') THEN 2
        END AS col_length,
        try_strptime(value, '%Y-%m-%d %H:%M:%S') AS as_time
    FROM cells
    WHERE value <> ''
)
SELECT
    table_name,
    colname,
    value AS raw_field_value,
    if(col_length IS NULL, 'invalid timestamp', 'too wide') AS err_reason,
    col_length,
    count(*) AS row_count
FROM sized
WHERE coalesce(length(value) > col_length, CAST(as_time AS VARCHAR) IS DISTINCT FROM value OR NOT isfinite(as_time))
GROUP BY table_name, colname, value, col_length
