-- Hours between each user's first events of adjacent steps.
SELECT earlier.user_id, earlier.step_order::INT AS transition_order,
    date_diff('us', earlier.event_time, later.event_time) / 3.6e9 AS hours
FROM {{ first_step_events }} AS earlier
JOIN {{ first_step_events }} AS later
    ON later.user_id = earlier.user_id AND later.step_order = earlier.step_order + 1
