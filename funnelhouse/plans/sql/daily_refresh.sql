SELECT user_id, signup_at, first_kyc_completed_at, card_activated_at, first_transaction_at,
    total_amount_eur,
    (SELECT count(*) FROM raw_transactions AS t WHERE t.user_id = u.user_id) AS transaction_rows,
    (SELECT count(*) FROM raw_funnel_events AS e WHERE e.user_id = u.user_id) AS funnel_rows
FROM {{ dim_users }} AS u
