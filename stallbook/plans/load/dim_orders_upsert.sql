-- uses: dim_orders, csv_orders_ingest
WITH winners AS (
    SELECT change.* EXCLUDE (line_id) REPLACE (left(order_status, 32) AS order_status)
    FROM csv_orders_ingest change JOIN feed_lines USING (line_id) JOIN feed_files USING (file_id)
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT *, if(order_id IN (SELECT order_id FROM dim_orders), 'updated', 'inserted') AS change_type FROM winners
UNION ALL
SELECT *, 'kept' FROM dim_orders ANTI JOIN winners USING (order_id)
