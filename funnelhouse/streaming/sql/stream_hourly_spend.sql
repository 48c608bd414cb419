SELECT date_trunc('hour', transaction_time) AS hour_start, transaction_type,
    count(*) AS transactions, sum(amount)::DOUBLE AS total_amount_eur,
    max(amount_eur) AS max_amount_eur
FROM {{ exact_transactions }}
WHERE load_date <= transaction_date + 3
GROUP BY ALL
