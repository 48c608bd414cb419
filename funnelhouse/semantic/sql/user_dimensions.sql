SELECT
    * REPLACE (
        coalesce(has_kyc_approved, false) AS has_kyc_approved,
        card_activated_at IS NOT NULL AS has_card_activated,
        first_transaction_at IS NOT NULL AS has_topup
    ),
    signup_at::DATE AS signup_at_date,
    date_trunc('week', signup_at)::DATE AS signup_at_week,
    date_trunc('month', signup_at)::DATE AS signup_at_month,
    first_kyc_started_at::DATE AS first_kyc_started_at_date,
    date_trunc('week', first_kyc_started_at)::DATE AS first_kyc_started_at_week,
    date_trunc('month', first_kyc_started_at)::DATE AS first_kyc_started_at_month,
    first_kyc_completed_at::DATE AS first_kyc_completed_at_date,
    date_trunc('week', first_kyc_completed_at)::DATE AS first_kyc_completed_at_week,
    date_trunc('month', first_kyc_completed_at)::DATE AS first_kyc_completed_at_month,
    card_activated_at::DATE AS card_activated_at_date,
    date_trunc('week', card_activated_at)::DATE AS card_activated_at_week,
    date_trunc('month', card_activated_at)::DATE AS card_activated_at_month,
    first_transaction_at::DATE AS first_transaction_at_date,
    date_trunc('week', first_transaction_at)::DATE AS first_transaction_at_week,
    date_trunc('month', first_transaction_at)::DATE AS first_transaction_at_month,
    year(signup_at)::INT AS signup_at_year
FROM {{ dim_users }}
