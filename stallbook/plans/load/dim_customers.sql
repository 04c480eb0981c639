-- uses: addresses
SELECT * REPLACE (left(customer_city, 256) AS customer_city, left(customer_state, 2) AS customer_state) FROM addresses
