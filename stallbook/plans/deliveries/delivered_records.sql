-- Every well-formed line as a map from column name to value.
-- uses: delivered_fields
SELECT line_id, feed, map_from_entries(list((column_name, value))) AS record
FROM delivered_fields
WHERE is_first_of_name
GROUP BY line_id, feed
