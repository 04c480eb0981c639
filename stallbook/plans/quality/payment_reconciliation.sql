WITH bills AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS billed FROM raw_order_items GROUP BY order_id
), receipts AS (
    SELECT order_id, sum(coalesce(payment_value, 0)) AS paid FROM raw_payments GROUP BY order_id
)
SELECT
    order_id,
    CASE
        WHEN billed IS NULL THEN 'no items'
        WHEN paid IS NULL THEN 'no payments'
        WHEN paid > billed THEN 'overpaid'
        WHEN paid < billed THEN 'underpaid'
    END AS problem,
    billed,
    paid,
    CAST(coalesce(paid, 0) - coalesce(billed, 0) AS DECIMAL(38, 2)) AS difference
FROM bills FULL JOIN receipts USING (order_id)
WHERE order_id IS NOT NULL AND problem IS NOT NULL
