WITH cells(column_name, x) AS (
    SELECT 'price', CAST(price AS DOUBLE) FROM raw_order_items
    UNION ALL SELECT 'freight_value', freight_value FROM raw_order_items
    UNION ALL SELECT 'payment_value', payment_value FROM raw_payments
    UNION ALL SELECT 'payment_installments', payment_installments FROM raw_payments
    UNION ALL SELECT 'review_score', review_score FROM raw_reviews
    UNION ALL SELECT 'product_weight_g', product_weight_g FROM raw_products
    UNION ALL SELECT 'product_length_cm', product_length_cm FROM raw_products
    UNION ALL SELECT 'product_height_cm', product_height_cm FROM raw_products
    UNION ALL SELECT 'product_width_cm', product_width_cm FROM raw_products
), measures AS (
    SELECT unnest([
        'price', 'freight_value', 'payment_value', 'payment_installments', 'review_score',
        'product_weight_g', 'product_length_cm', 'product_height_cm', 'product_width_cm'
    ]) AS column_name
)
SELECT
    column_name,
    count(x) AS value_count,
    avg(x) AS mean_value,
    stddev_samp(x) AS std_value,
    min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1,
    quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value
FROM measures LEFT JOIN (SELECT * FROM cells WHERE isfinite(x)) USING (column_name)
GROUP BY column_name
