WITH declared(table_name, columns) AS (
    VALUES
        ('raw_users', ['user_id', 'signup_at', 'country', 'device', 'marketing_channel']),
        ('raw_kyc', ['user_id', 'kyc_started_at', 'kyc_completed_at', 'kyc_status']),
        ('raw_cards', ['user_id', 'card_activated_at', 'card_type']),
        ('raw_transactions', ['user_id', 'transaction_time', 'amount_eur', 'category',
                              'merchant_country', 'transaction_type']),
        ('raw_funnel_events', ['user_id', 'step_order', 'step_name', 'event_time'])
),
as_text AS (
    SELECT 'raw_users' AS table_name, COLUMNS(*)::VARCHAR FROM raw_users
    UNION ALL BY NAME SELECT 'raw_kyc' AS table_name, COLUMNS(*)::VARCHAR FROM raw_kyc
    UNION ALL BY NAME SELECT 'raw_cards' AS table_name, COLUMNS(*)::VARCHAR FROM raw_cards
    UNION ALL BY NAME
    SELECT 'raw_transactions' AS table_name, COLUMNS(*)::VARCHAR FROM raw_transactions
    UNION ALL BY NAME
    SELECT 'raw_funnel_events' AS table_name, COLUMNS(*)::VARCHAR FROM raw_funnel_events
),
cells AS (
    SELECT table_name, column_name, nullif(content, '') AS content, 1 AS one
    FROM as_text UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
),
kinds AS (
    SELECT *, regexp_matches(column_name, '_(at|time)$') AS is_time,
        column_name IN ('user_id', 'step_order', 'amount_eur') AS is_number
    FROM (SELECT table_name, unnest(columns) AS column_name FROM declared)
)
SELECT table_name, column_name, count(one) AS row_count, count(one) - count(content) AS null_count,
    CASE WHEN NOT (is_time OR is_number) THEN coalesce(sum(length(content)), 0)::BIGINT END
        AS total_chars,
    min(CASE WHEN is_time THEN content END::TIMESTAMP) AS earliest,
    max(CASE WHEN is_time THEN content END::TIMESTAMP) AS latest
FROM kinds LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_time, is_number
