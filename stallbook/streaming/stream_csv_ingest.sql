-- uses: load_errors
SELECT
    file_id,
    feed,
    count(feed) FILTER (line_id NOT IN (SELECT line_id FROM load_errors)) AS accepted_lines,
    count(*) FILTER (feed IS NULL OR line_id IN (SELECT line_id FROM load_errors)) AS rejected_lines
FROM feed_lines LEFT JOIN feed_files USING (file_id)
GROUP BY file_id, feed
