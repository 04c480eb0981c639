-- uses: dim_orders
WITH outcomes AS (
    SELECT DISTINCT
        order_id,
        seller_id,
        order_delivered_customer_date > order_estimated_delivery_date AS is_late,
        order_purchase_timestamp + INTERVAL 3 DAY + (order_delivered_customer_date - order_delivered_carrier_date)
            > order_estimated_delivery_date AS is_late_anyway
    FROM dim_orders JOIN raw_order_items USING (order_id)
)
SELECT
    seller_id,
    count(*) AS order_count,
    count(*) FILTER (is_late) AS late_orders,
    count(*) FILTER (is_late AND NOT is_late_anyway) AS late_by_handling,
    count(*) FILTER (is_late AND is_late_anyway) AS late_in_transit,
    count(*) FILTER (is_late AND is_late_anyway IS NULL) AS late_for_unknown_cause
FROM outcomes
WHERE seller_id IS NOT NULL AND is_late IS NOT NULL
GROUP BY seller_id
