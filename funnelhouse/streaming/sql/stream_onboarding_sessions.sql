WITH moments AS (
    SELECT user_id, event_time, count(*) AS events, max(steps.step_order) AS step,
        event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM raw_funnel_events LEFT JOIN {{ steps }} AS steps USING (step_name)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY user_id, event_time
),
numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 30 MINUTES)
            OVER (PARTITION BY user_id ORDER BY event_time) AS session_no
    FROM moments
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
    sum(events)::BIGINT AS events, max(step)::INT AS furthest_step
FROM numbered
GROUP BY user_id, session_no
