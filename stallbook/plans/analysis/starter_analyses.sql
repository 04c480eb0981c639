-- Starter analyses in Spark SQL, which run_sql_file runs when it is given no file.
-- Copy this file and add your own; every warehouse table is a view under its name.
-- Two things differ from most warehouses' SQL, and the last statement shows both:
--   One date minus another is an interval. Write datediff(later, earlier) for a number of days.
--   Nulls sort as the smallest value, not the largest. Write NULLS FIRST or NULLS LAST where it matters.

-- What does each order status account for?
WITH baskets AS (
    SELECT order_id, sum(price + freight_value) AS basket FROM fact_order_items GROUP BY order_id
)
SELECT lower(trim(order_status)) AS status, count(*) AS orders, sum(basket) AS revenue, avg(basket) AS mean_basket
FROM baskets JOIN dim_orders USING (order_id)
GROUP BY 1;

-- Which categories earn the most, and how much of that is freight?
SELECT
    product_category_name,
    sum(price + freight_value) AS revenue,
    try_divide(sum(freight_value), sum(price + freight_value)) AS freight_share
FROM fact_order_items JOIN dim_products USING (product_id)
GROUP BY product_category_name
ORDER BY revenue DESC, product_category_name
LIMIT 10;

-- Where do the customers live who are in the best fifth on all three measures?
SELECT
    customer_state,
    count(DISTINCT customer_unique_id) AS best_customers,
    count(DISTINCT customer_unique_id) / (SELECT count(DISTINCT customer_unique_id) FROM customer_rfm) AS share_of_all
FROM customer_rfm
WHERE rfm_segment = '111'
GROUP BY customer_state;

-- How many seller addresses per state can't be placed on the map?
SELECT seller_state, count(*) AS addresses, count_if(geolocation_lat IS NULL) AS without_point
FROM dim_sellers LEFT JOIN dim_geolocation ON seller_zip_code_prefix = geolocation_zip_code_prefix
GROUP BY seller_state;

-- Who has not bought for the longest, those without a known purchase date first?
SELECT
    customer_unique_id,
    datediff((SELECT max(order_purchase_timestamp) FROM fact_order_items), max(order_purchase_timestamp)) AS idle_days
FROM fact_order_items
GROUP BY customer_unique_id
ORDER BY idle_days DESC NULLS FIRST, customer_unique_id
LIMIT 10;
