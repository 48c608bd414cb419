-- The events of the five steps, numbered by their name.
SELECT user_id, steps.step_order, step_name, event_time, load_date
FROM raw_funnel_events JOIN {{ steps }} AS steps USING (step_name)
