WITH records AS (
    SELECT 'raw_users' AS table_name, user_id, signup_at AS main_time,
        device IN ('iOS', 'Android', 'Web') AS good_code,
        row_number() OVER (PARTITION BY user_id, signup_at, country, device, marketing_channel)
            AS copy
    FROM raw_users
    UNION ALL
    SELECT 'raw_kyc', user_id, kyc_started_at, kyc_status IN ('APPROVED', 'FAILED', 'PENDING'),
        row_number() OVER (PARTITION BY user_id, kyc_started_at, kyc_completed_at, kyc_status)
    FROM raw_kyc
    UNION ALL
    SELECT 'raw_cards', user_id, card_activated_at, card_type IN ('Virtual', 'Physical'),
        row_number() OVER (PARTITION BY user_id, card_activated_at, card_type)
    FROM raw_cards
    UNION ALL
    SELECT 'raw_transactions', user_id, transaction_time,
        transaction_type IN ('CARD_PAYMENT', 'ATM_WITHDRAWAL', 'TRANSFER'),
        row_number() OVER (
            PARTITION BY user_id, transaction_time, amount_eur, category, merchant_country,
                transaction_type
        )
    FROM raw_transactions
    UNION ALL
    SELECT 'raw_funnel_events', user_id, event_time,
        step_name IN (SELECT step_name FROM {{ steps }}),
        row_number() OVER (PARTITION BY user_id, step_order, step_name, event_time)
    FROM raw_funnel_events
),
names AS (
    SELECT unnest(['raw_users', 'raw_kyc', 'raw_cards', 'raw_transactions', 'raw_funnel_events'])
        AS table_name
)
SELECT table_name, count(copy) AS row_count,
    count(copy) FILTER (records.user_id IS NULL) AS null_user_rows,
    count(records.user_id) FILTER (raw_users.user_id IS NULL) AS unknown_user_rows,
    count(copy) FILTER (main_time IS NULL) AS null_time_rows,
    count(copy) FILTER (main_time < signup_at) AS before_signup_rows,
    count(copy) FILTER (copy > 1) AS repeated_rows,
    count(copy) FILTER (good_code IS NOT TRUE) AS bad_code_rows
FROM names
LEFT JOIN records USING (table_name)
LEFT JOIN raw_users ON raw_users.user_id = records.user_id
GROUP BY table_name
