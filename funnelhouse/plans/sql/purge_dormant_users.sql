WITH stored AS (
    SELECT 'dim_users' AS table_name, user_id, signup_at AS dated_at,
        greatest(signup_at, first_kyc_started_at, first_kyc_completed_at, card_activated_at,
            first_transaction_at) AS seen_at
    FROM {{ dim_users }}
    UNION ALL
    SELECT 'fct_transactions', user_id, transaction_time, transaction_time
    FROM {{ fct_transactions }}
    UNION ALL
    SELECT 'fct_funnel', user_id, event_time, event_time FROM {{ fct_funnel }}
),
judged AS (
    SELECT *, user_id IS NOT NULL AND coalesce(
        max(seen_at) OVER (PARTITION BY user_id) < TIMESTAMP '2024-04-01', false) AS is_dormant
    FROM stored
)
SELECT table_name, date_trunc('month', dated_at)::DATE AS month_start,
    count(*) FILTER (is_dormant) AS erased_rows,
    count(DISTINCT user_id) FILTER (is_dormant) AS erased_users,
    count(*) FILTER (NOT is_dormant) AS kept_rows,
    count(DISTINCT user_id) FILTER (NOT is_dormant) AS kept_users
FROM judged
GROUP BY ALL
