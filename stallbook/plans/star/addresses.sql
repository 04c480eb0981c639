-- The distinct pairings of a person and an address, uncut.
SELECT DISTINCT * EXCLUDE (customer_id) FROM raw_customers
