-- uses: sale_rows
SELECT
    seller_id,
    row_number() OVER largest_first AS seller_rank,
    revenue,
    sum(revenue) OVER largest_first AS cumulative_revenue,
    CAST(cumulative_revenue AS DOUBLE) / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM (SELECT seller_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 2)) AS revenue FROM sale_rows GROUP BY seller_id)
WHERE seller_id IS NOT NULL
WINDOW largest_first AS (ORDER BY revenue DESC, seller_id)
