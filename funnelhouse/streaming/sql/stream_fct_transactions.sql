SELECT user_id, transaction_time, amount_eur, category, merchant_country, transaction_type,
    transaction_time::DATE AS transaction_date, hour(transaction_time)::INT AS transaction_hour,
    load_date
FROM raw_transactions
