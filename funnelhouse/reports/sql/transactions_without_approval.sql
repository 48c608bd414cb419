SELECT made.user_id, transaction_time, amount_eur, transaction_type, kyc_status, kyc_completed_at
FROM raw_transactions AS made
ASOF LEFT JOIN {{ kyc_decisions }} AS decisions
    ON decisions.user_id = made.user_id AND transaction_time >= kyc_completed_at
WHERE made.user_id IS NOT NULL AND transaction_time IS NOT NULL
    AND kyc_status IS DISTINCT FROM 'APPROVED'
