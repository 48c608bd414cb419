SELECT user_id, country, marketing_channel,
    raw_transactions.user_id IS NOT NULL AS has_transaction,
    transaction_time, amount_eur, category, transaction_type, total_transactions, total_amount_eur
FROM {{ dim_users }} LEFT JOIN raw_transactions USING (user_id)
