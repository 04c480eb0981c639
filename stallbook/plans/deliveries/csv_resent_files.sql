-- uses: csv_header_normalize
SELECT
    file_id,
    delivery_id,
    feed,
    first_value(file_id) OVER (PARTITION BY delivery_id, feed, names, records ORDER BY received_at, file_id)
        AS original_file_id,
    len(records) AS line_count
FROM feed_files
JOIN (SELECT file_id, list(raw_line ORDER BY raw_line) AS records FROM feed_lines GROUP BY file_id) USING (file_id)
LEFT JOIN (
    SELECT file_id, list(column_name ORDER BY field_position) AS names FROM csv_header_normalize GROUP BY file_id
) USING (file_id)
QUALIFY file_id <> original_file_id
