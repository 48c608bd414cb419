WITH RECURSIVE events AS (
    SELECT * FROM {{ step_events }} WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
progress(user_id, step_order, started_at, reached_at) AS (
    SELECT user_id, step_order, min(event_time), min(event_time)
    FROM events
    WHERE step_order = 1
    GROUP BY 1, 2
    UNION ALL
    SELECT events.user_id, events.step_order, started_at, min(event_time)
    FROM progress
    JOIN events ON events.user_id = progress.user_id AND events.step_order = progress.step_order + 1
    WHERE event_time BETWEEN reached_at AND started_at + INTERVAL 720 HOURS
    GROUP BY 1, 2, 3
)
SELECT step_order, step_name, count(user_id) AS users,
    100 * users / nullif(first(users) OVER (ORDER BY step_order), 0) AS pct_of_first,
    avg(date_diff('us', started_at, reached_at) / 3.6e9) AS avg_hours_from_first
FROM {{ steps }} LEFT JOIN progress USING (step_order)
GROUP BY step_order, step_name
