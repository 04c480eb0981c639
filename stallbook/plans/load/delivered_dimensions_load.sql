-- uses: delivered_records, load_errors, csv_delivery_check, dim_customers, dim_products, dim_sellers, dim_geolocation
WITH sent AS (
    SELECT feed, record, received_at, line_id AS line_no
    FROM delivered_records
    JOIN feed_lines USING (line_id)
    JOIN feed_files USING (file_id, feed)
    JOIN csv_delivery_check USING (delivery_id)
    ANTI JOIN load_errors USING (line_id)
    WHERE is_complete
), numbered AS (
    SELECT
        *,
        map_from_entries([
            (entry.key, if(regexp_full_match(entry.value, '-?[0-9]+(\.[0-9]+)?'), TRY_CAST(entry.value AS DOUBLE), NULL))
            FOR entry IN map_entries(record)
        ]) AS numbers
    FROM sent
), customers AS (
    SELECT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM raw_customers
    UNION
    SELECT
        record['customer_unique_id'],
        CAST(numbers['customer_zip_code_prefix'] AS BIGINT),
        record['customer_city'],
        record['customer_state']
    FROM numbered
    WHERE feed = 'customers'
), sellers AS (
    SELECT * FROM raw_sellers
    UNION
    SELECT
        record['seller_id'],
        CAST(numbers['seller_zip_code_prefix'] AS BIGINT),
        record['seller_city'],
        record['seller_state']
    FROM numbered
    WHERE feed = 'sellers'
), points AS (
    SELECT NULL AS received_at, * FROM raw_geolocation
    UNION ALL
    SELECT
        received_at,
        line_no,
        CAST(numbers['geolocation_zip_code_prefix'] AS BIGINT),
        numbers['geolocation_lat'],
        numbers['geolocation_lng']
    FROM numbered
    WHERE feed = 'geolocation'
), listings AS (
    SELECT NULL AS received_at, * FROM raw_products
    UNION ALL
    SELECT
        received_at,
        line_no,
        record['product_id'],
        record['product_category_name'],
        numbers['product_weight_g'],
        numbers['product_length_cm'],
        numbers['product_height_cm'],
        numbers['product_width_cm']
    FROM numbered
    WHERE feed = 'products'
), translations AS (
    SELECT NULL AS received_at, * FROM raw_category_translation
    UNION ALL
    SELECT received_at, line_no, record['product_category_name'], record['product_category_name_english']
    FROM sent
    WHERE feed = 'category_translation'
), products AS (
    SELECT product_id, left(coalesce(product_category_name_english, product_category_name), 256) AS category
    FROM (SELECT DISTINCT ON (product_id) * FROM listings ORDER BY received_at NULLS FIRST, line_no)
    LEFT JOIN (SELECT DISTINCT ON (product_category_name) * FROM translations ORDER BY received_at NULLS FIRST, line_no)
        USING (product_category_name)
)
SELECT * FROM (
    SELECT 'dim_customers', *, NULL, NULL, NULL
    FROM (
        SELECT * REPLACE (left(customer_city, 256) AS customer_city, left(customer_state, 2) AS customer_state)
        FROM customers
        EXCEPT ALL FROM dim_customers
    )
    UNION ALL
    SELECT 'dim_sellers', *, NULL, NULL, NULL
    FROM (
        SELECT * REPLACE (left(seller_city, 256) AS seller_city, left(seller_state, 2) AS seller_state) FROM sellers
        EXCEPT ALL FROM dim_sellers
    )
    UNION ALL
    SELECT 'dim_products', product_id, NULL, NULL, NULL, category, NULL, NULL
    FROM (FROM products EXCEPT ALL SELECT product_id, product_category_name FROM dim_products)
    UNION ALL
    SELECT 'dim_geolocation', NULL, geolocation_zip_code_prefix, NULL, NULL, NULL, geolocation_lat, geolocation_lng
    FROM (SELECT DISTINCT ON (geolocation_zip_code_prefix) * FROM points ORDER BY received_at NULLS FIRST, line_no)
    WHERE received_at IS NOT NULL
) AS gains (table_name, member_id, zip_code_prefix, city, state, category, latitude, longitude)
