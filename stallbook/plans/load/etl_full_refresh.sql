-- uses: dim_customers, dim_products, dim_sellers, dim_geolocation, sale_rows, dim_orders
SELECT table_name, load_order, 'loaded' AS status, row_count
FROM (
    SELECT 'dim_customers' AS table_name, 1 AS load_order, count(*) AS row_count FROM dim_customers
    UNION ALL SELECT 'dim_products', 2, count(*) FROM dim_products
    UNION ALL SELECT 'dim_sellers', 3, count(*) FROM dim_sellers
    UNION ALL SELECT 'dim_geolocation', 4, count(*) FROM dim_geolocation
    UNION ALL SELECT 'fact_order_items', 5, count(*) FROM sale_rows
    UNION ALL SELECT 'dim_orders', 6, count(*) FROM dim_orders
)
