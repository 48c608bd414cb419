SELECT file_id, feed, count(*) AS data_lines,
    count(*) FILTER (reason IS NULL) AS accepted,
    count(*) FILTER (reason = 'bad_header') AS bad_header,
    count(*) FILTER (reason = 'field_count') AS field_count,
    count(*) FILTER (reason = 'bad_value') AS bad_value,
    count(*) FILTER (reason = 'missing_step_order') AS missing_step_order,
    min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line
FROM {{ checked_lines }}
GROUP BY file_id, feed
