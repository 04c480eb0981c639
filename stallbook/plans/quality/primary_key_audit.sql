-- uses: dim_customers, dim_sellers, dim_products, dim_geolocation, dim_orders
SELECT table_name, key_value, if(key_value IS NULL, 'null key', 'repeated key') AS problem, count(*) AS row_count
FROM (
    SELECT 'dim_customers' AS table_name, customer_unique_id AS key_value FROM dim_customers
    UNION ALL SELECT 'dim_sellers', seller_id FROM dim_sellers
    UNION ALL SELECT 'dim_products', product_id FROM dim_products
    UNION ALL SELECT 'dim_geolocation', CAST(geolocation_zip_code_prefix AS VARCHAR) FROM dim_geolocation
    UNION ALL SELECT 'dim_orders', order_id FROM dim_orders
)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
