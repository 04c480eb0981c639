SELECT * FROM raw_orders ORDER BY line_no LIMIT 5
