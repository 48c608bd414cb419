WITH kyc AS (
    SELECT user_id,
        min(kyc_started_at) AS first_kyc_started_at,
        min(kyc_completed_at) AS first_kyc_completed_at,
        first(kyc_status ORDER BY kyc_started_at DESC NULLS FIRST, kyc_status DESC)
            FILTER (kyc_status IS NOT NULL) AS status,
        coalesce(status = 'APPROVED', false) AS has_kyc_approved
    FROM raw_kyc
    GROUP BY user_id
),
cards AS (
    SELECT user_id,
        min(card_activated_at) AS first_card_at,
        first(card_type ORDER BY card_activated_at DESC NULLS FIRST, card_type DESC)
            FILTER (card_type IS NOT NULL) AS latest_type,
        count(card_activated_at) > 0 AS has_card_activated
    FROM raw_cards
    GROUP BY user_id
),
spend AS (
    SELECT user_id,
        min(transaction_time) AS first_transaction_at,
        count(transaction_time) AS total_transactions,
        coalesce(sum(amount), 0)::DOUBLE AS total_amount_eur,
        count(transaction_time) > 0 AS has_topup
    FROM {{ exact_transactions }}
    GROUP BY user_id
)
SELECT user_id, signup_at, country, device, marketing_channel,
    first_kyc_started_at, first_kyc_completed_at, status AS kyc_status, has_kyc_approved,
    first_card_at AS card_activated_at, latest_type AS card_type, has_card_activated,
    first_transaction_at, total_transactions, total_amount_eur, has_topup,
    date_diff('us', signup_at, first_kyc_completed_at) / 1e6 / 3600 AS time_to_kyc_hours,
    date_diff('us', first_kyc_completed_at, first_card_at) / 1e6 / 3600 AS time_kyc_to_card_hours,
    date_diff('us', first_card_at, first_transaction_at) / 1e6 / 3600 AS time_card_to_first_tx_hours
FROM raw_users
LEFT JOIN kyc USING (user_id)
LEFT JOIN cards USING (user_id)
LEFT JOIN spend USING (user_id)
