WITH totals AS (
    SELECT
        CASE
            WHEN transaction_time IS NULL OR signup_at IS NULL THEN 'unknown'
            WHEN transaction_time < signup_at + INTERVAL 720 HOURS THEN 'new'
            ELSE 'mature'
        END AS tenure,
        transaction_type, count(*) AS transactions, coalesce(sum(amount), 0) AS total
    FROM {{ exact_transactions }} LEFT JOIN raw_users USING (user_id)
    WHERE transaction_type IS NOT NULL
    GROUP BY 1, 2
)
SELECT tenure, transaction_type, transactions, total::DOUBLE AS total_amount_eur,
    100 * transactions / sum(transactions) OVER same_tenure AS pct_of_transactions,
    100 * total::DOUBLE / nullif(sum(total) OVER same_tenure, 0) AS pct_of_amount
FROM totals
WINDOW same_tenure AS (PARTITION BY tenure)
