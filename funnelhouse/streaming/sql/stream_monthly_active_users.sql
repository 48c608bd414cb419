SELECT transaction_month, marketing_channel, count(DISTINCT user_id) AS active_users
FROM {{ exact_transactions }} LEFT JOIN raw_users USING (user_id)
WHERE user_id IS NOT NULL AND transaction_time IS NOT NULL
GROUP BY ALL
