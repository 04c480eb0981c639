-- Rounding is done on whole hundredths, half away from zero.
-- uses: sale_rows
WITH figures AS (
    SELECT
        sum(price) + sum(freight_value) AS total_revenue,
        count(DISTINCT order_id) AS total_orders,
        CAST(sum(amount) AS DOUBLE) / total_orders AS average_order_value,
        (CAST(abs(total_revenue) * 100 AS BIGINT) + 500000) // 1000000 AS revenue_shown,
        (CAST(abs(sum(amount)) * 200 AS BIGINT) + total_orders) // (2 * total_orders) AS average_shown
    FROM sale_rows
)
SELECT
    * EXCLUDE (revenue_shown, average_shown),
    format(if(total_revenue < 0, '(${:,}.{:02d}M)', '${:,}.{:02d}M'), revenue_shown // 100, revenue_shown % 100)
        AS revenue_text,
    format('{:,}', total_orders) AS orders_text,
    format(if(average_order_value < 0, '(${:,}.{:02d})', '${:,}.{:02d}'), average_shown // 100, average_shown % 100)
        AS average_order_value_text
FROM figures
