-- uses: delivered_fields
SELECT
    file_id,
    field_position,
    column_name,
    count(value) AS value_count,
    count(*) - count(value) AS null_count,
    CASE
        WHEN count(*) FILTER (regexp_full_match(value, '-?[0-9]+')) = count(*) THEN 'integer'
        WHEN count(*) FILTER (regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) = count(value) THEN 'float'
        ELSE 'text'
    END AS inferred_type
FROM delivered_fields
GROUP BY file_id, field_position, column_name
