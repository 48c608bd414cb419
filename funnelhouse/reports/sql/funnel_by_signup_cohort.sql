WITH cohorts AS (
    SELECT date_trunc('month', signup_at)::DATE AS signup_month, step_order, step_name,
        count(*) AS cohort_users, count(*) FILTER (reached) AS users,
        users / cohort_users AS conversion
    FROM {{ user_steps }}
    WHERE signup_at IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT cohorts.*, cohorts.conversion - earlier.conversion AS conversion_change
FROM cohorts
LEFT JOIN cohorts AS earlier
    ON earlier.step_order = cohorts.step_order
    AND earlier.signup_month + INTERVAL 1 MONTH = cohorts.signup_month
