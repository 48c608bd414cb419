SELECT date_trunc('week', event_time)::DATE AS event_week, country, device,
    count(*) AS steps_count,
    count(DISTINCT user_id) AS users_in_step,
    count(DISTINCT user_id) FILTER (step_name = 'VIEWED_SIGNUP')
        AS viewed_signup_users,
    count(DISTINCT user_id) FILTER (step_name = 'STARTED_REGISTRATION')
        AS started_registration_users,
    count(DISTINCT user_id) FILTER (step_name = 'KYC_COMPLETED')
        AS kyc_completed_users,
    count(DISTINCT user_id) FILTER (step_name = 'CARD_ACTIVATED')
        AS card_activated_users,
    count(DISTINCT user_id) FILTER (step_name = 'FIRST_TOPUP')
        AS first_topup_users
FROM raw_funnel_events LEFT JOIN raw_users USING (user_id)
GROUP BY 1, 2, 3
