-- uses: addresses
SELECT
    customer_unique_id,
    customer_zip_code_prefix,
    left(a.customer_city, 256) AS customer_city,
    left(a.customer_state, 2) AS customer_state,
    count(*) OVER (PARTITION BY customer_unique_id) AS address_count
FROM addresses a
WHERE customer_unique_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_unique_id ORDER BY customer_zip_code_prefix, a.customer_city, a.customer_state
) = 1
