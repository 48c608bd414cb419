SELECT grouping(country, device, marketing_channel)::INT AS rolled_up,
    country, device, marketing_channel, step_name,
    count(*) AS events, count(DISTINCT user_id) AS approx_users
FROM {{ step_events }} JOIN raw_users USING (user_id)
GROUP BY step_name, CUBE (country, device, marketing_channel)
