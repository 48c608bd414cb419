SELECT country, count(*) AS users, count(card_activated_at) AS activated,
    activated / users AS activation_rate,
    row_number() OVER (ORDER BY activation_rate DESC, country)::INT AS rate_rank
FROM {{ dim_users }}
WHERE country IS NOT NULL
GROUP BY country
