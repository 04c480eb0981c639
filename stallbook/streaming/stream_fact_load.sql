-- Once everything has arrived, the streamed table is the one that a full load builds.
-- uses: fact_order_items
SELECT * FROM fact_order_items
