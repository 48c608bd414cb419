SELECT transaction_month, country, device, count(DISTINCT user_id) AS active_users,
    coalesce(sum(amount), 0)::DOUBLE AS total_amount_eur,
    total_amount_eur / active_users AS eur_per_active_user
FROM {{ exact_transactions }} LEFT JOIN raw_users USING (user_id)
WHERE user_id IS NOT NULL AND transaction_time IS NOT NULL
GROUP BY 1, 2, 3
