WITH cells AS (
    FROM raw_orders UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
), counts AS (
    SELECT column_name, value, count(*) AS n FROM cells GROUP BY column_name, value
)
SELECT
    column_name,
    'string' AS data_type,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS non_null_count,
    (SELECT count(*) FROM raw_orders) - non_null_count AS null_count,
    count(value) AS distinct_count,
    first(value ORDER BY n DESC, value) AS top_value,
    max(n) AS top_count
FROM (SELECT column_name FROM (DESCRIBE raw_orders) WHERE column_name <> 'line_no')
LEFT JOIN counts USING (column_name)
GROUP BY column_name
