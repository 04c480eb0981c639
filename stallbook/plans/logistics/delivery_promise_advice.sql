-- uses: order_lanes
WITH trips AS (
    SELECT
        *,
        CAST(ceil(epoch(delivered - date_trunc('day', purchased)) / 86400) AS BIGINT) AS needed_days,
        cume_dist() OVER (PARTITION BY seller_state, customer_state ORDER BY needed_days) AS share_met
    FROM order_lanes
)
SELECT
    seller_state,
    customer_state,
    count(*) AS order_count,
    count(*) FILTER (delivered <= promised) / count(*) AS on_time_share,
    avg(epoch(promised - date_trunc('day', purchased)) / 86400) AS mean_promised_days,
    min(needed_days) FILTER (share_met >= 0.95) AS advised_days
FROM trips
GROUP BY seller_state, customer_state
