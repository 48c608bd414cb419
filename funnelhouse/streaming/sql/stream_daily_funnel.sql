SELECT event_time::DATE AS event_date, step_name,
    count(*) AS events, count(DISTINCT user_id) AS users
FROM {{ step_events }}
WHERE event_time IS NOT NULL
GROUP BY ALL
