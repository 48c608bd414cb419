SELECT reached.user_id, reached.step_order, reached.step_name,
    reached.event_time AS reached_at, resumed.event_time AS resumed_at
FROM {{ first_step_events }} AS reached
LEFT JOIN {{ first_step_events }} AS resumed
    ON resumed.user_id = reached.user_id AND resumed.step_order = reached.step_order + 1
WHERE reached.step_order < 5
    AND reached_at + INTERVAL 72 HOURS < (SELECT max(event_time) FROM raw_funnel_events)
    AND (resumed_at IS NULL OR resumed_at > reached_at + INTERVAL 72 HOURS)
