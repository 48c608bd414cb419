WITH payments AS (
    SELECT user_id, count(*) AS transactions, count(amount) AS amounts, sum(amount) AS total
    FROM {{ exact_transactions }}
    WHERE transaction_type = 'CARD_PAYMENT'
    GROUP BY user_id
),
topups AS (
    SELECT user_id, count(*) AS events
    FROM raw_funnel_events
    WHERE step_name = 'FIRST_TOPUP'
    GROUP BY user_id
)
SELECT card_type, coalesce(has_kyc_approved, false) AS has_kyc_approved,
    count(*) AS users_count,
    sum(transactions)::BIGINT AS transactions_count,
    sum(total)::DOUBLE AS total_amount_eur,
    sum(total)::DOUBLE / sum(amounts) AS avg_transaction_amount_eur,
    sum(events)::BIGINT AS steps_count
FROM {{ dim_users }} JOIN payments USING (user_id) JOIN topups USING (user_id)
GROUP BY 1, 2
