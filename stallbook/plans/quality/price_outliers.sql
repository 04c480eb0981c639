SELECT * FROM (
    SELECT
        product_id,
        price,
        median_price,
        CASE
            WHEN price <= 0 THEN 'not positive'
            WHEN median_price > 0 AND price > 10 * median_price THEN 'too high'
            WHEN 10 * price < median_price THEN 'too low'
        END AS problem,
        count(*) AS item_rows
    FROM raw_order_items
    LEFT JOIN (
        SELECT product_id, CAST(median(CAST(price AS DOUBLE)) AS DECIMAL(11, 3)) AS median_price
        FROM raw_order_items
        GROUP BY product_id
    ) USING (product_id)
    GROUP BY ALL
)
WHERE problem IS NOT NULL
