-- uses: dim_orders
WITH spans AS (
    SELECT
        CAST(order_purchase_timestamp AS DATE) AS opens,
        CASE WHEN order_delivered_customer_date IS NOT NULL
            THEN greatest(CAST(order_delivered_customer_date AS DATE), opens) END AS closes,
        CASE WHEN order_estimated_delivery_date IS NOT NULL
            THEN greatest(CAST(order_estimated_delivery_date AS DATE) + 1, opens) END AS overdue
    FROM dim_orders
    WHERE opens IS NOT NULL
        AND (closes IS NOT NULL OR lower(trim(order_status)) IN ('created', 'processing', 'shipped'))
), days AS (
    SELECT opens AS day FROM spans
    UNION SELECT closes FROM spans
    UNION SELECT overdue FROM spans WHERE closes IS NULL OR closes > overdue
)
SELECT
    day,
    count(*) FILTER (opens = day) AS placed,
    count(*) FILTER (closes = day) AS delivered,
    count(*) FILTER (closes IS NULL OR closes > day) AS open_orders,
    count(*) FILTER ((closes IS NULL OR closes > day) AND overdue <= day) AS overdue_orders
FROM days JOIN spans ON opens <= day
GROUP BY day
