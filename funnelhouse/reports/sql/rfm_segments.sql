WITH users AS (
    SELECT user_id, max(transaction_date) AS last_day, count(*) AS transactions,
        coalesce(sum(amount), 0) AS total, count(*) OVER () AS n
    FROM {{ exact_transactions }}
    WHERE user_id IS NOT NULL AND transaction_time IS NOT NULL
    GROUP BY user_id
)
SELECT user_id, (max(last_day) OVER () - last_day)::INT AS recency_days, transactions,
    total::DOUBLE AS total_amount_eur,
    (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // n)::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY transactions) - 1) // n)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total) - 1) // n)::INT AS monetary_score
FROM users
