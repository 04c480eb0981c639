-- uses: sales_by_load
SELECT purchase_month, count(*) FILTER (in_first_load) AS rows_before, count(*) AS rows_after, sum(amount) AS revenue
FROM sales_by_load
GROUP BY purchase_month
