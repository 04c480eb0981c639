SELECT
    CAST(row_number() OVER (ORDER BY count(*) DESC, customer_state) AS INTEGER) AS row_no,
    customer_state,
    count(*) AS customer_count
FROM raw_customers
WHERE customer_state IS NOT NULL
GROUP BY customer_state
QUALIFY row_no <= 15
