SELECT date_trunc('month', coalesce(transaction_time, event_time))::DATE AS activity_month,
    count(DISTINCT user_id) FILTER (transaction_type = 'CARD_PAYMENT') AS card_paying_users,
    count(DISTINCT user_id) FILTER (transaction_time IS NOT NULL) AS transacting_users,
    count(DISTINCT user_id) FILTER (event_time IS NOT NULL) AS in_app_users,
    count(DISTINCT user_id) AS any_users
FROM (FROM raw_transactions UNION ALL BY NAME FROM raw_funnel_events)
WHERE user_id IS NOT NULL AND activity_month IS NOT NULL
GROUP BY 1
