SELECT date_trunc('week', signup_at)::DATE AS signup_week,
    count(DISTINCT user_id) AS users_count,
    count(DISTINCT user_id) FILTER (transaction_time IS NOT NULL) AS topup_users,
    count(spend.user_id) AS transactions_count,
    sum(amount)::DOUBLE AS total_amount_eur,
    avg(amount) AS avg_transaction_amount_eur,
    total_amount_eur / users_count AS eur_per_user
FROM raw_users LEFT JOIN {{ exact_transactions }} AS spend USING (user_id)
GROUP BY 1
