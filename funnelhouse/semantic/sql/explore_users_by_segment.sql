WITH spend AS (
    SELECT user_id, count(*) AS transactions, sum(amount) AS amount
    FROM {{ exact_transactions }}
    GROUP BY user_id
),
events AS (
    SELECT user_id, count(*) AS events, bool_or(step_name = 'FIRST_TOPUP') AS topped_up
    FROM raw_funnel_events
    GROUP BY user_id
)
SELECT country, device, marketing_channel,
    count(*) AS users_count,
    count(*) FILTER (has_kyc_approved) AS approved_users,
    count(card_activated_at) AS card_activated_users,
    count(first_transaction_at) AS topup_users,
    count(card_activated_at) / count(*) AS card_activation_rate,
    coalesce(sum(transactions), 0)::BIGINT AS transactions_count,
    sum(amount)::DOUBLE AS total_amount_eur,
    coalesce(sum(events), 0)::BIGINT AS steps_count,
    count(*) FILTER (topped_up) AS first_topup_users
FROM {{ dim_users }} LEFT JOIN spend USING (user_id) LEFT JOIN events USING (user_id)
GROUP BY 1, 2, 3
