SELECT user_id, country, device, kyc_status, raw_funnel_events.user_id IS NOT NULL AS has_event,
    step_order, step_name, event_time
FROM {{ dim_users }} LEFT JOIN raw_funnel_events USING (user_id)
