-- The measures scored in fifths with 1 as best.
-- uses: rfm_measures
SELECT
    *,
    ntile(5) OVER by_recency AS recency_score,
    ntile(5) OVER by_frequency AS frequency_score,
    ntile(5) OVER by_monetary AS monetary_score
FROM rfm_measures
WINDOW
    by_recency AS (ORDER BY recency NULLS LAST, customer_unique_id NULLS LAST),
    by_frequency AS (ORDER BY frequency DESC, customer_unique_id NULLS LAST),
    by_monetary AS (ORDER BY monetary DESC NULLS FIRST, customer_unique_id NULLS LAST)
