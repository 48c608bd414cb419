WITH calendar AS (
    SELECT unnest(
        generate_series(min(event_time)::DATE, max(event_time)::DATE, INTERVAL 1 DAY)
    )::DATE AS event_date
    FROM raw_funnel_events
)
SELECT event_date, steps.step_name, count(DISTINCT user_id) AS users
FROM (SELECT * FROM calendar, {{ steps }}) AS steps
LEFT JOIN raw_funnel_events AS events
    ON event_time::DATE = event_date AND events.step_name = steps.step_name
GROUP BY ALL
