-- uses: delivered_records, number_errors
SELECT
    line_id,
    record['order_id'] AS order_id,
    TRY_CAST(record['order_item_id'] AS SMALLINT) AS order_item_id,
    record['product_id'] AS product_id,
    record['seller_id'] AS seller_id,
    TRY_CAST(record['price'] AS DECIMAL(10, 2)) AS price,
    TRY_CAST(record['freight_value'] AS DECIMAL(10, 2)) AS freight_value
FROM delivered_records
WHERE feed = 'order_items' AND line_id NOT IN (
    SELECT line_id FROM number_errors
    WHERE is_first_of_name AND column_name IN ('order_item_id', 'price', 'freight_value')
)
