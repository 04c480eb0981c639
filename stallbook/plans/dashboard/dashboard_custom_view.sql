-- The default view: join all five tables in full, then count each table's rows once per cell.
-- uses: fact_order_items, dim_customers, order_timelines, dim_geolocation, customer_rfm_refresh
WITH joined AS MATERIALIZED (
    SELECT
        dim_customers.customer_state, delivery_timeline, fact_row, order_id, price, freight_value, review_score,
        rfm_row, recency, point_row, geolocation_lat, geolocation_lng
    FROM (SELECT *, row_number() OVER () AS fact_row FROM fact_order_items)
    LEFT JOIN order_timelines USING (order_id)
    LEFT JOIN (SELECT *, row_number() OVER () AS rfm_row FROM customer_rfm_refresh) USING (customer_unique_id)
    FULL JOIN dim_customers USING (customer_unique_id)
    FULL JOIN (SELECT *, row_number() OVER () AS point_row FROM dim_geolocation)
        ON geolocation_zip_code_prefix = customer_zip_code_prefix
), once_per_cell AS (
    SELECT DISTINCT customer_state, delivery_timeline, fact_row, order_id, price, freight_value, review_score
    FROM joined WHERE fact_row IS NOT NULL
    UNION ALL BY NAME
    SELECT DISTINCT customer_state, delivery_timeline, rfm_row, recency FROM joined WHERE rfm_row IS NOT NULL
    UNION ALL BY NAME
    SELECT DISTINCT customer_state, delivery_timeline, point_row, geolocation_lat, geolocation_lng
    FROM joined WHERE point_row IS NOT NULL
)
SELECT
    customer_state,
    delivery_timeline,
    sum(price) + sum(freight_value) AS total_revenue,
    nullif(count(DISTINCT order_id), 0) AS total_orders,
    CAST(sum(price + freight_value) AS DOUBLE) / total_orders AS average_order_value,
    avg(COLUMNS('^(review_score|recency|geolocation_l..)$')) AS "avg_\1"
FROM once_per_cell
GROUP BY customer_state, delivery_timeline
