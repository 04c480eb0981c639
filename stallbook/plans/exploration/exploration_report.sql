-- uses: orders_profile, order_status_distribution, review_score_distribution, top_product_categories
-- uses: top_customer_states, top_category_revenue, review_box_by_timeliness
SELECT 'missing' AS section, column_name AS label, CAST(null_count AS DOUBLE) AS value FROM orders_profile
UNION ALL SELECT 'unique', column_name, distinct_count FROM orders_profile
UNION ALL SELECT 'status', order_status, order_count FROM order_status_distribution
UNION ALL SELECT 'score', CAST(review_score AS VARCHAR), review_count FROM review_score_distribution
UNION ALL SELECT 'category', product_category_name, product_count FROM top_product_categories
UNION ALL SELECT 'state', customer_state, customer_count FROM top_customer_states
UNION ALL SELECT 'category_revenue', product_category_name_english, revenue FROM top_category_revenue
UNION ALL SELECT 'median_score', delivery_timeliness, median FROM review_box_by_timeliness
