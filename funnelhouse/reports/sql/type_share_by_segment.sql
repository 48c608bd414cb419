SELECT segment_kind, segment, transaction_type, count(*) AS transactions,
    100 * transactions / sum(transactions) OVER (PARTITION BY segment_kind, segment)
        AS pct_of_segment
FROM (SELECT transaction_type, country, device FROM raw_transactions JOIN raw_users USING (user_id))
    UNPIVOT (segment FOR segment_kind IN (country, device))
WHERE transaction_type IS NOT NULL
GROUP BY 1, 2, 3
