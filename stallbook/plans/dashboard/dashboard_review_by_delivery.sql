-- uses: fact_order_items, order_timelines
SELECT delivery_timeline, count(*) AS item_rows, CAST(sum(review_score) AS BIGINT) AS review_score_sum
FROM fact_order_items JOIN order_timelines USING (order_id)
WHERE delivery_timeline <> 'In Transit'
GROUP BY delivery_timeline
