-- uses: load_errors
SELECT * FROM load_errors ORDER BY starttime DESC, line_id DESC, field_position LIMIT 1
