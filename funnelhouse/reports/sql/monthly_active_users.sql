SELECT transaction_month, count(DISTINCT user_id) AS active_users
FROM {{ exact_transactions }}
WHERE transaction_time IS NOT NULL
GROUP BY transaction_month
