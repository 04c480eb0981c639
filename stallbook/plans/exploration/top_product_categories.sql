SELECT
    CAST(row_number() OVER (ORDER BY count(*) DESC, product_category_name) AS INTEGER) AS row_no,
    product_category_name,
    count(*) AS product_count
FROM raw_products
WHERE product_category_name IS NOT NULL
GROUP BY product_category_name
QUALIFY row_no <= 10
