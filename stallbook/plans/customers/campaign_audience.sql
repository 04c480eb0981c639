-- uses: rfm_segment_labels, sale_rows, dim_products
WITH favourites AS (
    SELECT customer_unique_id, product_category_name AS favourite_category, sum(amount) AS category_revenue
    FROM sale_rows JOIN dim_products USING (product_id)
    WHERE product_category_name IS NOT NULL AND amount IS NOT NULL
    GROUP BY customer_unique_id, product_category_name
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY sum(amount) DESC, product_category_name) = 1
)
SELECT customer_unique_id, segment_label, recency, frequency, monetary, favourite_category, category_revenue
FROM rfm_segment_labels LEFT JOIN favourites USING (customer_unique_id)
WHERE segment_label <> 'Other'
