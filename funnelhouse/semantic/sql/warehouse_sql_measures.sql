WITH users AS (
    SELECT count(*) AS users_count,
        count(*) FILTER (has_kyc_approved) AS approved_users,
        count(card_activated_at) AS card_activated_users,
        count(first_transaction_at) AS topup_users,
        sum(total_amount_eur::DECIMAL(18, 2))::DOUBLE AS total_amount_all_users_eur,
        count(card_activated_at) / nullif(count(*), 0) AS card_activation_rate
    FROM {{ dim_users }}
),
transactions AS (
    SELECT count(*) AS transactions_count,
        sum(amount)::DOUBLE AS total_amount_eur,
        avg(amount) AS avg_transaction_amount_eur,
        count(*) FILTER (transaction_type = 'CARD_PAYMENT') AS card_payments_count,
        count(*) FILTER (transaction_type = 'ATM_WITHDRAWAL') AS atm_withdrawals_count,
        count(*) FILTER (transaction_type = 'TRANSFER') AS transfers_count
    FROM {{ exact_transactions }}
),
funnel AS (
    SELECT count(*) AS steps_count,
        count(DISTINCT user_id) AS users_in_step,
        count(DISTINCT user_id) FILTER (step_name = 'VIEWED_SIGNUP')
            AS viewed_signup_users,
        count(DISTINCT user_id) FILTER (step_name = 'STARTED_REGISTRATION')
            AS started_registration_users,
        count(DISTINCT user_id) FILTER (step_name = 'KYC_COMPLETED')
            AS kyc_completed_users,
        count(DISTINCT user_id) FILTER (step_name = 'CARD_ACTIVATED')
            AS funnel_card_activated_users,
        count(DISTINCT user_id) FILTER (step_name = 'FIRST_TOPUP')
            AS first_topup_users
    FROM raw_funnel_events
)
SELECT * FROM users POSITIONAL JOIN transactions POSITIONAL JOIN funnel
