-- uses: sale_rows, dim_products
SELECT
    seller_id,
    CAST(row_number() OVER (PARTITION BY seller_id ORDER BY sum(amount) DESC, product_category_name) AS INTEGER) AS row_no,
    product_category_name,
    sum(amount) AS revenue,
    count(*) AS item_rows
FROM sale_rows JOIN dim_products USING (product_id)
WHERE seller_id IS NOT NULL AND product_category_name IS NOT NULL AND amount IS NOT NULL
GROUP BY seller_id, product_category_name
QUALIFY row_no <= 3
