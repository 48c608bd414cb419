SELECT country, country = merchant_country AS is_domestic,
    CASE WHEN amount < 10 THEN 'small' WHEN amount < 100 THEN 'medium' ELSE 'large' END
        AS ticket_size,
    count(DISTINCT user_id) AS users_count,
    count(*) AS transactions_count,
    sum(amount)::DOUBLE AS total_amount_eur,
    sum(amount)::DOUBLE / count(DISTINCT user_id) AS eur_per_user,
    max(amount_eur) AS largest_amount_eur,
    count(DISTINCT user_id) FILTER (
        user_id IN (SELECT user_id FROM raw_funnel_events WHERE step_name = 'FIRST_TOPUP')
    ) AS first_topup_users
FROM {{ dim_users }} JOIN {{ exact_transactions }} USING (user_id)
WHERE has_kyc_approved AND amount > 0
GROUP BY 1, 2, 3
