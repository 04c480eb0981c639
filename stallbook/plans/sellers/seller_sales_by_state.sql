-- uses: sale_rows
SELECT
    seller_id,
    customer_state,
    sum(amount) AS revenue,
    count(DISTINCT order_id) AS total_orders,
    CAST(revenue AS DOUBLE) / nullif(sum(sum(amount)) OVER (PARTITION BY customer_state), 0) AS market_share,
    rank() OVER (PARTITION BY customer_state ORDER BY sum(amount) DESC) AS state_rank
FROM sale_rows
WHERE seller_id IS NOT NULL AND amount IS NOT NULL
GROUP BY seller_id, customer_state
