WITH spend AS (
    SELECT user_id, category, count(*) AS transactions, sum(amount) AS amount
    FROM {{ exact_transactions }}
    GROUP BY ALL
),
events AS (SELECT user_id, step_name, count(*) AS events FROM raw_funnel_events GROUP BY ALL)
SELECT category, step_name,
    count(*) AS users_count,
    sum(users.total_amount_eur::DECIMAL(18, 2))::DOUBLE AS total_amount_all_users_eur,
    coalesce(sum(transactions), 0)::BIGINT AS transactions_count,
    sum(amount)::DOUBLE AS total_amount_eur,
    coalesce(sum(events), 0)::BIGINT AS steps_count
FROM {{ dim_users }} AS users LEFT JOIN spend USING (user_id) LEFT JOIN events USING (user_id)
GROUP BY 1, 2
