-- uses: sale_rows, addresses
SELECT relation, key_value, if(key_value IS NULL, 'null reference', 'orphan') AS problem, count(*) AS row_count
FROM (
    SELECT 'product' AS relation, product_id AS key_value FROM sale_rows ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'seller', seller_id FROM sale_rows ANTI JOIN raw_sellers USING (seller_id)
    UNION ALL SELECT 'customer', customer_unique_id FROM sale_rows ANTI JOIN raw_customers USING (customer_unique_id)
    UNION ALL SELECT 'zip', CAST(customer_zip_code_prefix AS VARCHAR)
    FROM addresses ANTI JOIN raw_geolocation ON geolocation_zip_code_prefix = customer_zip_code_prefix
)
GROUP BY relation, key_value
