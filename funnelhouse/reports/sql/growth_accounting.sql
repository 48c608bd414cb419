WITH active AS (
    SELECT DISTINCT user_id, transaction_month AS active_in
    FROM {{ exact_transactions }}
    WHERE user_id IS NOT NULL AND transaction_time IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(active_in), max(active_in), INTERVAL 1 MONTH))::DATE
        AS transaction_month
    FROM active
),
states AS (
    SELECT transaction_month,
        bool_or(active_in = transaction_month) AS this_month,
        bool_or(active_in = transaction_month - INTERVAL 1 MONTH) AS last_month,
        bool_or(active_in < transaction_month) AS earlier
    FROM calendar, active
    GROUP BY transaction_month, user_id
)
SELECT transaction_month,
    count(*) FILTER (this_month) AS active_users,
    count(*) FILTER (this_month AND NOT earlier) AS new_users,
    count(*) FILTER (this_month AND last_month) AS retained_users,
    count(*) FILTER (this_month AND earlier AND NOT last_month) AS returning_users,
    count(*) FILTER (last_month AND NOT this_month) AS lapsed_users
FROM states
GROUP BY transaction_month
