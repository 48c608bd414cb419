WITH members AS (
    SELECT user_id, date_trunc('month', signup_at)::DATE AS signup_month
    FROM raw_users
    WHERE signup_at IS NOT NULL
),
triangle AS (
    SELECT signup_month, count(*) AS cohort_users,
        unnest(generate_series(
            0,
            date_diff('month', signup_month, (SELECT max(transaction_time) FROM raw_transactions))
        ))::INT AS months_since
    FROM members
    GROUP BY signup_month
),
activity AS (
    SELECT signup_month AS cohort, user_id, amount,
        date_diff('month', signup_month, transaction_month) AS age
    FROM {{ exact_transactions }} JOIN members USING (user_id)
)
SELECT signup_month, months_since, cohort_users,
    count(DISTINCT user_id) FILTER (age = months_since) AS active_users,
    active_users / cohort_users AS retention,
    coalesce(sum(amount), 0)::DOUBLE / cohort_users AS cumulative_eur_per_user
FROM triangle LEFT JOIN activity ON cohort = signup_month AND age BETWEEN 0 AND months_since
GROUP BY 1, 2, 3
