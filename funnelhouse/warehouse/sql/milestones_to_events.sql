SELECT user_id, step_order, step_name, event_time
FROM (
    SELECT user_id, 'VIEWED_SIGNUP' AS step_name, signup_at AS event_time FROM raw_users
    UNION ALL SELECT user_id, 'KYC_COMPLETED', kyc_completed_at FROM raw_kyc
    UNION ALL SELECT user_id, 'CARD_ACTIVATED', card_activated_at FROM raw_cards
    UNION ALL SELECT user_id, 'FIRST_TOPUP', min(transaction_time) FROM raw_transactions GROUP BY 1
)
JOIN {{ steps }} USING (step_name)
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
