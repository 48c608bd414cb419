SELECT grain, date_trunc(grain, transaction_time)::DATE AS period_start, category,
    count(*) AS transactions_count,
    sum(amount)::DOUBLE AS total_amount_eur,
    avg(amount) AS avg_transaction_amount_eur
FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM {{ exact_transactions }})
GROUP BY 1, 2, 3
