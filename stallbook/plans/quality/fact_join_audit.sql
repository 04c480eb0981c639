WITH tallies AS (
    SELECT
        order_id,
        count(*) FILTER (kind = 'order') AS order_rows,
        count(*) FILTER (kind = 'item') AS item_rows,
        count(*) FILTER (kind = 'match') AS customer_matches
    FROM (
        SELECT order_id, 'order' AS kind FROM raw_orders
        UNION ALL SELECT order_id, 'item' FROM raw_order_items
        UNION ALL SELECT order_id, 'match' FROM raw_orders JOIN raw_customers USING (customer_id)
    )
    GROUP BY order_id
)
SELECT
    order_id,
    CASE
        WHEN order_rows = 0 THEN 'no order'
        WHEN item_rows = 0 THEN 'no items'
        WHEN customer_matches = 0 THEN 'no customer'
        WHEN customer_matches > 1 THEN 'multiplied'
    END AS problem,
    * EXCLUDE (order_id),
    customer_matches * item_rows AS fact_rows
FROM tallies
WHERE problem IS NOT NULL
