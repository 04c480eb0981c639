-- uses: fact_order_items
WITH as_text AS (
    SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), 'NULL') FROM fact_order_items
), quoted AS (
    SELECT if(regexp_matches(COLUMNS(*), '[|"\r\n]'), '"' || replace(COLUMNS(*), '"', '""') || '"', COLUMNS(*))
    FROM as_text
)
SELECT concat_ws('|', *COLUMNS(*)) AS staged_line FROM quoted
