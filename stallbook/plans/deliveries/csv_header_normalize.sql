-- uses: split_records
SELECT *, replace(regexp_replace(lower(raw_name), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ' ', '_') AS column_name
FROM (
    SELECT id AS file_id, CAST(generate_subscripts(fields, 1) AS INTEGER) AS field_position, unnest(fields) AS raw_name
    FROM split_records
    WHERE kind = 'header'
)
