SELECT device, hour(transaction_time)::INT AS transaction_hour,
    count(*) AS transactions_count,
    count(*) FILTER (transaction_type = 'CARD_PAYMENT') AS card_payments_count,
    count(*) FILTER (transaction_type = 'ATM_WITHDRAWAL') AS atm_withdrawals_count,
    count(*) FILTER (transaction_type = 'TRANSFER') AS transfers_count,
    sum(amount)::DOUBLE AS total_amount_eur
FROM {{ exact_transactions }} LEFT JOIN raw_users USING (user_id)
GROUP BY 1, 2
