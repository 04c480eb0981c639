-- uses: sale_rows, dim_customers, dim_geolocation
WITH marks AS (
    SELECT customer_state AS state, customer_zip_code_prefix AS zip,
        if(count(DISTINCT customer_city) > 1, '*', min(customer_city)) AS customer_city
    FROM dim_customers
    GROUP BY state, zip
), earnings AS (
    SELECT state, zip, sum(price) + sum(freight_value) AS total_revenue
    FROM (SELECT DISTINCT customer_unique_id, customer_state AS state, customer_zip_code_prefix AS zip FROM dim_customers)
    JOIN sale_rows USING (customer_unique_id)
    GROUP BY state, zip
)
SELECT
    marks.state AS customer_state,
    marks.zip AS customer_zip_code_prefix,
    repeat('0', 5 - length(CAST(marks.zip AS VARCHAR))) || marks.zip AS zip_text,
    customer_city,
    geolocation_lat AS latitude,
    geolocation_lng AS longitude,
    total_revenue
FROM marks
LEFT JOIN earnings ON earnings.state IS NOT DISTINCT FROM marks.state AND earnings.zip IS NOT DISTINCT FROM marks.zip
LEFT JOIN dim_geolocation ON geolocation_zip_code_prefix = marks.zip
