SELECT country, device, transition_order,
    count(*) AS users, avg(hours) AS avg_hours, median(hours) AS median_hours
FROM {{ transition_hours }} JOIN raw_users USING (user_id)
WHERE country IS NOT NULL AND device IS NOT NULL
GROUP BY ALL
