-- Transactions with a decimal amount, so that sums are exact, and with their day and month.
SELECT *, amount_eur::DECIMAL(18, 2) AS amount, transaction_time::DATE AS transaction_date,
    date_trunc('month', transaction_time)::DATE AS transaction_month
FROM raw_transactions
