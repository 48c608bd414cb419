SELECT user_id, step_order, step_name, event_time
FROM raw_funnel_events
