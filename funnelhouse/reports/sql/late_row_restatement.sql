SELECT transaction_date,
    count(*) FILTER (on_time) AS first_transactions,
    count(DISTINCT user_id) FILTER (on_time) AS first_users,
    coalesce(sum(amount) FILTER (on_time), 0)::DOUBLE AS first_amount_eur,
    count(*) AS final_transactions,
    count(DISTINCT user_id) AS final_users,
    coalesce(sum(amount), 0)::DOUBLE AS final_amount_eur,
    max(load_date) AS settled_on
FROM (SELECT *, load_date <= transaction_date + 1 AS on_time FROM {{ exact_transactions }})
WHERE transaction_date IS NOT NULL
GROUP BY transaction_date
