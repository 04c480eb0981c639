-- uses: delivered_records, number_errors, csv_delivery_check, csv_resent_files, csv_orders_ingest, csv_items_ingest
WITH due AS (
    SELECT line_id, delivery_id
    FROM feed_lines
    JOIN feed_files USING (file_id)
    JOIN csv_delivery_check USING (delivery_id)
    ANTI JOIN csv_resent_files USING (file_id)
    WHERE is_complete
), records AS (
    SELECT * FROM delivered_records JOIN due USING (line_id)
    WHERE line_id NOT IN (
        SELECT line_id FROM number_errors
        WHERE is_first_of_name AND feed || '.' || column_name IN (
            'customers.customer_zip_code_prefix', 'payments.payment_installments', 'payments.payment_value',
            'reviews.review_score'
        )
    )
), buyers AS (
    SELECT delivery_id, record['customer_id'] AS customer_id, record['customer_unique_id'] AS customer_unique_id
    FROM records WHERE feed = 'customers'
), paid_by_type AS (
    SELECT
        delivery_id,
        record['order_id'] AS order_id,
        record['payment_type'] AS kind,
        count(*) AS uses,
        sum(TRY_CAST(record['payment_value'] AS DECIMAL(10, 2))) AS amount,
        max(TRY_CAST(record['payment_installments'] AS SMALLINT)) AS installments
    FROM records WHERE feed = 'payments' GROUP BY ALL
), paid AS (
    SELECT
        delivery_id,
        order_id,
        sum(amount) AS amount,
        max(installments) AS installments,
        first(kind ORDER BY uses DESC, kind) FILTER (kind IS NOT NULL) AS kind
    FROM paid_by_type GROUP BY delivery_id, order_id
), scored AS (
    SELECT delivery_id, record['order_id'] AS order_id, avg(TRY_CAST(record['review_score'] AS INTEGER)) AS score
    FROM records WHERE feed = 'reviews' GROUP BY ALL
)
SELECT
    delivery_id,
    order_id,
    order_item_id,
    product_id,
    seller_id,
    customer_unique_id,
    order_purchase_timestamp,
    price,
    freight_value,
    TRY_CAST(coalesce(amount, 0) AS DECIMAL(10, 2)) AS payment_value,
    CAST(coalesce(installments, 0) AS SMALLINT) AS payment_installments,
    left(kind, 32) AS payment_type,
    CAST(coalesce(trunc(score), 0) AS SMALLINT) AS review_score
FROM (SELECT * FROM csv_orders_ingest JOIN due USING (line_id))
JOIN buyers USING (delivery_id, customer_id)
JOIN (SELECT * FROM csv_items_ingest JOIN due USING (line_id)) USING (delivery_id, order_id)
LEFT JOIN paid USING (delivery_id, order_id)
LEFT JOIN scored USING (delivery_id, order_id)
