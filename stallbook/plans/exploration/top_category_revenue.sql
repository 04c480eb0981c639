SELECT
    CAST(row_number() OVER (ORDER BY coalesce(sum(price), 0) DESC, product_category_name_english) AS INTEGER) AS row_no,
    product_category_name_english,
    CAST(coalesce(sum(price), 0) AS DECIMAL(38, 2)) AS revenue
FROM raw_order_items
JOIN raw_products USING (product_id)
JOIN raw_category_translation USING (product_category_name)
WHERE product_category_name_english IS NOT NULL
GROUP BY product_category_name_english
QUALIFY row_no <= 10
