-- uses: review_delivery_delays
WITH boxes AS (
    SELECT
        delivery_timeliness,
        count(*) AS review_count,
        quantile_cont(review_score, 0.25) AS q1,
        quantile_cont(review_score, 0.5) AS median,
        quantile_cont(review_score, 0.75) AS q3
    FROM review_delivery_delays
    WHERE review_score IS NOT NULL
    GROUP BY delivery_timeliness
), scores AS (
    SELECT boxes.*, review_score, review_score BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM boxes JOIN review_delivery_delays USING (delivery_timeliness)
)
SELECT
    * EXCLUDE (review_score, inside),
    min(review_score) FILTER (inside) AS whisker_low,
    max(review_score) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outlier_count
FROM scores
GROUP BY ALL
