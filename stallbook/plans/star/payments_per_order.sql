WITH prevailing AS (
    SELECT order_id, payment_type
    FROM raw_payments
    WHERE payment_type IS NOT NULL
    GROUP BY order_id, payment_type
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, payment_type) = 1
)
SELECT
    order_id,
    count(*) AS payment_count,
    CAST(coalesce(sum(payment_value), 0) AS DECIMAL(38, 2)) AS payment_value,
    max(payment_installments) AS payment_installments,
    prevailing.payment_type
FROM raw_payments LEFT JOIN prevailing USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY order_id, prevailing.payment_type
