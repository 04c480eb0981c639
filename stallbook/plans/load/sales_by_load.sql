-- The sales, marked by whether their order line comes before the first line of the latest purchase month.
-- uses: timed_orders, sale_rows
WITH cut AS (
    SELECT min(line_no) AS first_line
    FROM timed_orders
    WHERE order_purchase_timestamp >= (SELECT date_trunc('month', max(order_purchase_timestamp)) FROM timed_orders)
)
SELECT *, coalesce(line_no < (SELECT first_line FROM cut), false) AS in_first_load FROM sale_rows
