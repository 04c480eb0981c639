-- The numeric fields that can't be loaded.
-- uses: delivered_fields
SELECT * FROM (
    SELECT
        *,
        CASE
            WHEN column_name IN ('order_item_id', 'payment_installments', 'review_score') THEN 'smallint'
            WHEN ends_with(column_name, '_zip_code_prefix') THEN 'int'
            WHEN column_name IN ('price', 'freight_value', 'payment_value') THEN 'decimal(10,2)'
        END AS col_type,
        CASE
            WHEN NOT regexp_full_match(value, if(col_type LIKE '%int', '-?[0-9]+', '-?[0-9]+(\.[0-9]+)?'))
                THEN 'invalid number'
            WHEN col_type = 'smallint' AND TRY_CAST(value AS SMALLINT) IS NULL THEN 'overflow'
            WHEN col_type = 'int' AND TRY_CAST(value AS INTEGER) IS NULL THEN 'overflow'
            WHEN col_type = 'decimal(10,2)' AND TRY_CAST(value AS DECIMAL(10, 2)) IS NULL THEN 'overflow'
            WHEN col_type = 'decimal(10,2)' AND abs(TRY_CAST(value AS DECIMAL(18, 2))) >= 1e8 THEN 'overflow'
        END AS err_reason
    FROM delivered_fields
    WHERE value IS NOT NULL
)
WHERE col_type IS NOT NULL AND err_reason IS NOT NULL
