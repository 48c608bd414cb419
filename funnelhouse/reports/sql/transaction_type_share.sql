SELECT transaction_type, count(*) AS transactions,
    100 * transactions / sum(transactions) OVER () AS pct_of_total
FROM raw_transactions
WHERE transaction_type IS NOT NULL
GROUP BY transaction_type
