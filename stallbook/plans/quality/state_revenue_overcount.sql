-- uses: rfm_measures, addresses
SELECT
    left(customer_state, 2) AS customer_state,
    CAST(coalesce(sum(monetary), 0) AS DECIMAL(38, 2)) AS reported_revenue,
    CAST(coalesce(sum(monetary) FILTER (place = 1), 0) AS DECIMAL(38, 2)) AS single_revenue,
    reported_revenue - single_revenue AS overcount
FROM (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY customer_unique_id ORDER BY customer_zip_code_prefix, customer_city, customer_state
        ) AS place
    FROM addresses
)
JOIN rfm_measures USING (customer_unique_id)
GROUP BY 1
