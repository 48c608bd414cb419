WITH recorded AS (
    SELECT user_id, step_name, min(event_time) AS source_time
    FROM {{ milestones_to_events }}
    GROUP BY ALL
),
compared AS (
    SELECT user_id, step_name, source_time, event_time,
        date_diff('us', source_time, event_time) / 1e6 AS gap_seconds
    FROM recorded FULL JOIN {{ first_step_events }} USING (user_id, step_name)
    WHERE step_name IN ('VIEWED_SIGNUP', 'KYC_COMPLETED', 'CARD_ACTIVATED')
)
SELECT user_id, step_name,
    CASE
        WHEN event_time IS NULL THEN 'missing_event'
        WHEN source_time IS NULL THEN 'missing_source'
        ELSE 'time_differs'
    END AS problem,
    source_time, event_time, gap_seconds
FROM compared
WHERE gap_seconds IS NULL OR abs(gap_seconds) > 60
