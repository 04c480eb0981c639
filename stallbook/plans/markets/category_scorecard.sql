-- uses: sale_rows, dim_products, order_timelines, reviews_per_order
SELECT
    product_category_name,
    count(*) AS item_rows,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_unique_id) AS customer_count,
    sum(amount) AS revenue,
    CAST(revenue AS DOUBLE) / total_orders AS average_order_value,
    count(DISTINCT order_id) FILTER (delivery_timeline = 'Delayed') AS delayed_orders,
    avg(mean_score) FILTER (place_in_order = 1) AS mean_review
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_category_name, order_id) AS place_in_order
    FROM sale_rows LEFT JOIN dim_products USING (product_id)
)
JOIN order_timelines USING (order_id)
LEFT JOIN reviews_per_order USING (order_id)
GROUP BY product_category_name
