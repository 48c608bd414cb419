WITH cells (table_name, column_name, raw_value, codes) AS (
    SELECT 'raw_users', 'country', country, 'UK,DE,FR,ES,IT,AT' FROM raw_users
    UNION ALL SELECT 'raw_users', 'device', device, 'iOS,Android,Web' FROM raw_users
    UNION ALL SELECT 'raw_users', 'marketing_channel', marketing_channel,
        'Organic,Paid Search,Referral,Social,Influencer' FROM raw_users
    UNION ALL SELECT 'raw_kyc', 'kyc_status', kyc_status, 'APPROVED,FAILED,PENDING' FROM raw_kyc
    UNION ALL SELECT 'raw_cards', 'card_type', card_type, 'Virtual,Physical' FROM raw_cards
    UNION ALL SELECT 'raw_transactions', 'category', category,
        'Groceries,Restaurants,Transport,Online Shopping,Travel,Subscriptions' FROM raw_transactions
    UNION ALL SELECT 'raw_transactions', 'merchant_country', merchant_country,
        'UK,DE,FR,ES,IT,AT' FROM raw_transactions
    UNION ALL SELECT 'raw_transactions', 'transaction_type', transaction_type,
        'CARD_PAYMENT,ATM_WITHDRAWAL,TRANSFER' FROM raw_transactions
    UNION ALL SELECT 'raw_funnel_events', 'step_name', step_name,
        'VIEWED_SIGNUP,STARTED_REGISTRATION,KYC_COMPLETED,CARD_ACTIVATED,FIRST_TOPUP'
        FROM raw_funnel_events
),
spelled AS (
    SELECT *, count(*) AS row_count,
        nullif(regexp_replace(
            nfc_normalize(raw_value), '^[\x09-\x0D\x85\pZ]+|[\x09-\x0D\x85\pZ]+$', '', 'g'
        ), '') AS spelling
    FROM cells
    GROUP BY ALL
),
rated AS (
    SELECT *, sum(row_count) OVER (PARTITION BY column_name, spelling) AS spelling_rows,
        [code FOR code IN string_split(codes, ',') IF lower(code) = lower(spelling)][1] AS listed
    FROM spelled
)
SELECT table_name, column_name, raw_value,
    coalesce(listed, first_value(spelling) OVER (
        PARTITION BY column_name, lower(spelling) ORDER BY spelling_rows DESC, spelling
    )) AS clean_value,
    listed IS NOT NULL AS is_listed,
    row_count
FROM rated
