SELECT
    *,
    first_value(customer_city) OVER (
        PARTITION BY customer_state, strip_accents(lower(trim(customer_city))) ORDER BY row_count DESC, customer_city
    ) AS standard_city
FROM (
    SELECT left(customer_state, 2) AS customer_state, customer_city, count(*) AS row_count
    FROM raw_customers
    WHERE customer_state IS NOT NULL AND customer_city IS NOT NULL
    GROUP BY 1, 2
)
QUALIFY customer_city <> standard_city
