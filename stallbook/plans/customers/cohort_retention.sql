-- uses: sale_rows
WITH members AS (
    SELECT customer_unique_id, min(purchase_month) AS cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM sale_rows
    WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT
    cohort_month,
    CAST(date_diff('month', cohort_month, purchase_month) AS INTEGER) AS months_since,
    count(DISTINCT customer_unique_id) AS active_customers,
    cohort_size,
    active_customers / cohort_size AS retention,
    sum(amount) AS revenue
FROM sale_rows JOIN members USING (customer_unique_id)
WHERE purchase_month IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
