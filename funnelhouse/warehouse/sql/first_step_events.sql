SELECT user_id, step_order, step_name, event_time, load_date
FROM {{ step_events }}
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, step_order ORDER BY event_time, load_date) = 1
