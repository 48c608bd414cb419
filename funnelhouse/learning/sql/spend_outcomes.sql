-- The rows that the early spend model predicts for, without the prediction.
WITH numbered AS (
    SELECT user_id, amount, min(transaction_date) OVER (PARTITION BY user_id) AS first_day,
        transaction_date - first_day AS day_no,
        CASE
            WHEN first_day + 89 > max(transaction_date) OVER () THEN 'open'
            WHEN first_day < '2024-10-01' THEN 'train'
            ELSE 'test'
        END AS split
    FROM {{ exact_transactions }}
    WHERE user_id IS NOT NULL AND transaction_time IS NOT NULL
)
SELECT user_id, split, coalesce(sum(amount) FILTER (day_no <= 13), 0)::DOUBLE AS early_eur,
    if(split = 'open', NULL, coalesce(sum(amount) FILTER (day_no BETWEEN 14 AND 89), 0))::DOUBLE
        AS later_eur
FROM numbered
GROUP BY user_id, split
