SELECT user_id, step_order, step_name, event_time,
    event_time::DATE AS event_date,
    date_trunc('week', event_time)::DATE AS event_week,
    date_trunc('month', event_time)::DATE AS event_month,
    year(event_time)::INT AS event_year,
    signup_at, country, device, marketing_channel
FROM raw_funnel_events LEFT JOIN raw_users USING (user_id)
