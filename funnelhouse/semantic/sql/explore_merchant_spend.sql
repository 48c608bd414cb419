SELECT country, merchant_country, transaction_type,
    count(*) AS transactions_count,
    sum(amount)::DOUBLE AS total_amount_eur,
    avg(amount) AS avg_transaction_amount_eur,
    count(DISTINCT raw_users.user_id) AS users_count
FROM {{ exact_transactions }} LEFT JOIN raw_users USING (user_id)
GROUP BY 1, 2, 3
