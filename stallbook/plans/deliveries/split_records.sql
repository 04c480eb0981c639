-- The fields of every well-quoted header and line.
SELECT
    kind,
    id,
    [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS fields
FROM (
    SELECT 'header' AS kind, file_id AS id, regexp_replace(header_line, '^\x{FEFF}', '') AS text FROM feed_files
    UNION ALL
    SELECT 'line', line_id, raw_line FROM feed_lines
)
WHERE regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+')
