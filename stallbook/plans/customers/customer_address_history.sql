-- uses: timed_orders
WITH purchases AS (
    SELECT DISTINCT ON (customer_unique_id, order_purchase_timestamp)
        customer_unique_id, order_purchase_timestamp AS valid_from, customer_zip_code_prefix, customer_city, customer_state
    FROM timed_orders JOIN raw_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    ORDER BY customer_zip_code_prefix, customer_city, customer_state
), moves AS (
    SELECT * FROM purchases
    WINDOW history AS (PARTITION BY customer_unique_id ORDER BY valid_from)
    QUALIFY row_number() OVER history = 1
        OR lag(customer_zip_code_prefix) OVER history IS DISTINCT FROM customer_zip_code_prefix
        OR lag(customer_city) OVER history IS DISTINCT FROM customer_city
        OR lag(customer_state) OVER history IS DISTINCT FROM customer_state
)
SELECT
    customer_unique_id,
    valid_from,
    lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY valid_from) AS valid_to,
    * EXCLUDE (customer_unique_id, valid_from)
FROM moves
