-- uses: sale_rows
SELECT
    days.seller_id,
    days.purchase_date,
    CAST(coalesce(sum(amount) FILTER (sale.purchase_date = days.purchase_date), 0) AS DECIMAL(38, 2)) AS revenue,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 2)) AS revenue_30d,
    count(DISTINCT order_id) AS orders_30d
FROM (SELECT DISTINCT seller_id, purchase_date FROM sale_rows) days
JOIN sale_rows sale
    ON sale.seller_id = days.seller_id AND sale.purchase_date BETWEEN days.purchase_date - 29 AND days.purchase_date
GROUP BY days.seller_id, days.purchase_date
