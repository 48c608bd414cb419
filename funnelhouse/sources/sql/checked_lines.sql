-- Every non-empty data line of the CSV delivery, with its values by column name and its fault.
WITH declared(feed, columns) AS (
    VALUES
        ('users', ['user_id', 'signup_at', 'country', 'device', 'marketing_channel']),
        ('kyc', ['user_id', 'kyc_started_at', 'kyc_completed_at', 'kyc_status']),
        ('cards', ['user_id', 'card_activated_at', 'card_type']),
        ('transactions', ['user_id', 'transaction_time', 'amount_eur', 'category',
                          'merchant_country', 'transaction_type']),
        ('funnel_events', ['user_id', 'step_order', 'step_name', 'event_time'])
),
split AS (
    SELECT *,
        [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
         FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM csv_lines
),
bound AS (
    SELECT line.file_id, line.line_no, line.feed, line.line_text, columns,
        list_bool_and([len([h FOR h IN header.fields IF h = c]) = 1 FOR c IN columns]) IS TRUE
            AS good_header,
        len(line.fields) = len(header.fields) AS good_width,
        [CASE WHEN v NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL') THEN v END
         FOR v IN [line.fields[list_position(header.fields, c)] FOR c IN columns]] AS contents
    FROM split AS line
    LEFT JOIN split AS header ON header.file_id = line.file_id AND header.line_no = 1
    LEFT JOIN declared ON declared.feed = line.feed
    WHERE line.line_no > 1 AND line.line_text <> ''
),
cells AS (
    SELECT file_id, line_no, unnest(columns) AS name, unnest(contents) AS content,
        generate_subscripts(columns, 1) AS place
    FROM bound
    WHERE good_header AND good_width
),
faults AS (
    SELECT file_id, line_no, arg_min(name, place) AS bad_column
    FROM cells
    WHERE content IS NOT NULL AND NOT CASE
        WHEN name IN ('user_id', 'step_order') THEN
            regexp_full_match(content, '-?[0-9]+') AND try_cast(content AS BIGINT) IS NOT NULL
        WHEN name = 'amount_eur' THEN
            regexp_full_match(content, '-?[0-9]+(\.[0-9]{1,2})?')
            AND try_cast(split_part(content, '.', 1) AS BIGINT) IS NOT NULL
        WHEN regexp_matches(name, '_(at|time)$') THEN
            regexp_full_match(
                content, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
            )
            AND content NOT LIKE '0000%'
            AND try_cast(content AS TIMESTAMP) IS NOT NULL
        ELSE true
    END
    GROUP BY ALL
)
SELECT file_id, line_no, feed, line_text, map(columns, contents) AS content, bad_column,
    CASE
        WHEN NOT good_header THEN 'bad_header'
        WHEN NOT good_width THEN 'field_count'
        WHEN bad_column IS NOT NULL THEN 'bad_value'
        WHEN feed = 'funnel_events' AND contents[2] IS NULL THEN 'missing_step_order'
    END AS reason
FROM bound
LEFT JOIN faults USING (file_id, line_no)
