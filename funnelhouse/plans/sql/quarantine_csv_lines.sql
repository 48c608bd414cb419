SELECT file_id, line_no, feed, line_text, reason, bad_column
FROM {{ checked_lines }}
WHERE reason IS NOT NULL
