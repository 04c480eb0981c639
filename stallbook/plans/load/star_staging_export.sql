-- uses: etl_full_refresh
SELECT table_name, load_order, row_count AS record_count FROM etl_full_refresh
