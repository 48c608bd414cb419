WITH arrivals AS (
    SELECT user_id, load_date FROM raw_users
    UNION ALL SELECT user_id, load_date FROM raw_kyc
    UNION ALL SELECT user_id, load_date FROM raw_cards
    UNION ALL SELECT user_id, load_date FROM raw_transactions
)
SELECT user_id, first_kyc_completed_at, kyc_status, card_activated_at, card_type,
    first_transaction_at, total_transactions, total_amount_eur, last_load_date
FROM {{ dim_users }}
JOIN (SELECT user_id, max(load_date) AS last_load_date FROM arrivals GROUP BY 1) USING (user_id)
