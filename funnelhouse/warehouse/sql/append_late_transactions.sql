SELECT transaction_date, count(*) AS row_count, sum(amount)::DOUBLE AS total_amount_eur,
    min(load_number) AS first_load, max(load_number) AS last_load
FROM (
    SELECT *,
        CASE WHEN load_date < '2025-03-01' THEN 1 WHEN load_date <= '2025-03-15' THEN 2 ELSE 3 END
            AS load_number
    FROM {{ exact_transactions }}
)
GROUP BY transaction_date
