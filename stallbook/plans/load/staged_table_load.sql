-- uses: addresses
SELECT
    nullif(customer_unique_id, 'NULL') AS customer_unique_id,
    customer_zip_code_prefix,
    left(nullif(customer_city, 'NULL'), 256) AS customer_city,
    left(nullif(customer_state, 'NULL'), 2) AS customer_state
FROM addresses
