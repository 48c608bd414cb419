SELECT device, count(*) AS users, count(card_activated_at) AS activated,
    activated / users AS activation_rate,
    row_number() OVER (ORDER BY activation_rate DESC, device)::INT AS rate_rank
FROM {{ dim_users }}
WHERE device IS NOT NULL
GROUP BY device
