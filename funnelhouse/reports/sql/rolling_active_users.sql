WITH active AS (
    SELECT DISTINCT user_id, transaction_date
    FROM {{ exact_transactions }}
    WHERE user_id IS NOT NULL AND transaction_time IS NOT NULL
),
calendar AS (
    SELECT unnest(
        generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY)
    )::DATE AS activity_date
    FROM active
)
SELECT activity_date,
    count(DISTINCT user_id) FILTER (transaction_date = activity_date) AS active_1d,
    count(DISTINCT user_id) FILTER (transaction_date > activity_date - 7) AS active_7d,
    count(DISTINCT user_id) AS active_30d,
    active_1d / nullif(active_30d, 0) AS stickiness
FROM calendar LEFT JOIN active ON transaction_date BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
