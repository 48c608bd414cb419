-- The rows that the inactivity model scores, without the score.
WITH timed AS (
    SELECT split, user_id, cutoff, transaction_time,
        transaction_time >= cutoff - 90 AND transaction_time < cutoff AS is_history,
        transaction_time >= cutoff AND transaction_time < cutoff + 30 AS is_outcome
    FROM raw_transactions,
        (VALUES ('train', DATE '2025-01-01'), ('test', DATE '2025-03-01')) AS cutoffs(split, cutoff)
    WHERE user_id IS NOT NULL
)
SELECT split, user_id, count(*) FILTER (is_history) AS transactions_90d,
    (cutoff - max(transaction_time::DATE) FILTER (is_history))::INT AS recency_days,
    NOT bool_or(is_outcome) AS inactive
FROM timed
GROUP BY split, user_id, cutoff
HAVING transactions_90d > 0
