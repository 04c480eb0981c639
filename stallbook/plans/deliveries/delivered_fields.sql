-- Every field of every well-formed line, under its column's name.
-- uses: split_records, csv_header_normalize
SELECT
    file_id,
    feed,
    line_id,
    field_position,
    column_name,
    if(field IN ('', 'NULL', 'null', 'NA', 'N/A', 'NaN', 'nan', 'None'), NULL, field) AS value,
    field_position = min(field_position) OVER (PARTITION BY line_id, column_name) AS is_first_of_name
FROM (
    SELECT line_id, file_id, unnest(line.fields) AS field, CAST(generate_subscripts(line.fields, 1) AS INTEGER) AS field_position
    FROM feed_lines
    JOIN split_records line ON line.kind = 'line' AND line.id = line_id
    JOIN split_records head ON head.kind = 'header' AND head.id = file_id
    WHERE len(line.fields) = len(head.fields)
)
JOIN csv_header_normalize USING (file_id, field_position)
JOIN feed_files USING (file_id)
