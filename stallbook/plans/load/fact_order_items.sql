-- uses: sale_rows, payments_per_order, reviews_per_order
SELECT
    order_id,
    order_item_id,
    product_id,
    seller_id,
    customer_unique_id,
    order_purchase_timestamp,
    price,
    freight_value,
    TRY_CAST(coalesce(payment_value, 0) AS DECIMAL(10, 2)) AS payment_value,
    CAST(coalesce(payment_installments, 0) AS SMALLINT) AS payment_installments,
    left(payment_type, 32) AS payment_type,
    TRY_CAST(coalesce(stored_score, 0) AS SMALLINT) AS review_score
FROM sale_rows
LEFT JOIN payments_per_order USING (order_id)
LEFT JOIN reviews_per_order USING (order_id)
