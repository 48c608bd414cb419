SELECT facts.*,
    date_trunc('week', transaction_time)::DATE AS transaction_week,
    date_trunc('month', transaction_time)::DATE AS transaction_month,
    year(transaction_time)::INT AS transaction_year,
    signup_at, country, device, marketing_channel
FROM {{ fct_transactions }} AS facts LEFT JOIN raw_users USING (user_id)
