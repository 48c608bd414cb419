WITH spenders AS (
    SELECT country, user_id, sum(amount) AS total
    FROM {{ exact_transactions }} JOIN raw_users USING (user_id)
    WHERE country IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT country,
    row_number() OVER (PARTITION BY country ORDER BY total DESC, user_id)::INT AS spend_rank,
    user_id, total::DOUBLE AS total_amount_eur,
    100 * total::DOUBLE / nullif(sum(total) OVER (PARTITION BY country), 0) AS pct_of_country
FROM spenders
QUALIFY spend_rank <= 10
