-- uses: delivered_fields, number_errors
SELECT line_id, field_position, received_at AS starttime, err_reason, raw_line, raw_field_value, colname, col_type
FROM (
    SELECT line_id, field_position, err_reason, value AS raw_field_value, column_name AS colname, col_type
    FROM number_errors
    UNION ALL
    SELECT line_id, 0, 'malformed line', NULL, NULL, NULL FROM feed_lines ANTI JOIN delivered_fields USING (line_id)
)
JOIN feed_lines USING (line_id)
JOIN feed_files USING (file_id)
