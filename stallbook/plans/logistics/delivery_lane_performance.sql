-- uses: order_lanes
SELECT
    seller_state,
    customer_state,
    count(*) AS order_count,
    avg(epoch(shipped - purchased) / 86400) AS mean_handling_days,
    avg(epoch(delivered - shipped) / 86400) AS mean_transit_days,
    count(*) FILTER (delivered > promised) / count(*) AS delayed_share
FROM order_lanes
WHERE shipped IS NOT NULL
GROUP BY seller_state, customer_state
