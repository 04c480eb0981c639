WITH deliveries AS (
    SELECT delivery_id, count(DISTINCT file_id) AS file_count, count(line_id) AS line_count, list(DISTINCT feed) AS feeds
    FROM feed_files LEFT JOIN feed_lines USING (file_id)
    GROUP BY delivery_id
)
SELECT
    * EXCLUDE (feeds),
    coalesce(array_to_string([
        feed FOR feed IN [
            'category_translation', 'customers', 'geolocation', 'order_items', 'orders',
            'payments', 'products', 'reviews', 'sellers'
        ] IF NOT list_contains(feeds, feed)
    ], ','), '') AS missing_feeds,
    missing_feeds = '' AS is_complete
FROM deliveries
