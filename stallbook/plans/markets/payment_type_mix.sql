-- uses: sale_rows, payments_per_order
SELECT
    left(payment_type, 32) AS payment_type,
    count(*) AS order_count,
    CAST(coalesce(sum(payment_value), 0) AS DECIMAL(38, 2)) AS paid,
    avg(coalesce(payment_installments, 0)) AS mean_installments,
    count(*) / sum(count(*)) OVER () AS order_share
FROM (SELECT DISTINCT order_id FROM sale_rows) LEFT JOIN payments_per_order USING (order_id)
GROUP BY 1
