SELECT
    product_id,
    left(coalesce(product_category_name_english, product_category_name), 256) AS product_category_name,
    TRY_CAST(trunc(if(NOT isnan(COLUMNS('.*_(g|cm)$')), COLUMNS('.*_(g|cm)$'), 0)) AS INTEGER) AS "\0"
FROM (SELECT DISTINCT ON (product_id) * FROM raw_products ORDER BY line_no)
LEFT JOIN (SELECT DISTINCT ON (product_category_name) * FROM raw_category_translation ORDER BY line_no)
    USING (product_category_name)
