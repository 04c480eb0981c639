-- uses: sale_rows, order_timelines, reviews_per_order
WITH sold AS (
    SELECT
        seller_id,
        count(*) AS item_rows,
        count(DISTINCT order_id) AS total_orders,
        count(DISTINCT customer_unique_id) AS customer_count,
        sum(amount) AS revenue,
        CAST(revenue AS DOUBLE) / total_orders AS average_order_value
    FROM sale_rows
    GROUP BY seller_id
), served AS (
    SELECT seller_id, count(*) FILTER (delivery_timeline = 'Delayed') AS delayed_orders, avg(mean_score) AS mean_review
    FROM (SELECT DISTINCT seller_id, order_id FROM sale_rows)
    JOIN order_timelines USING (order_id)
    LEFT JOIN reviews_per_order USING (order_id)
    GROUP BY seller_id
)
SELECT * FROM sold JOIN served USING (seller_id)
