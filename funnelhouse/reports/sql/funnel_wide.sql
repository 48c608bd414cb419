SELECT user_id,
    min(event_time) FILTER (step_name = 'VIEWED_SIGNUP') AS viewed_signup_at,
    min(event_time) FILTER (step_name = 'STARTED_REGISTRATION') AS started_registration_at,
    min(event_time) FILTER (step_name = 'KYC_COMPLETED') AS kyc_completed_at,
    min(event_time) FILTER (step_name = 'CARD_ACTIVATED') AS card_activated_at,
    min(event_time) FILTER (step_name = 'FIRST_TOPUP') AS first_topup_at,
    date_diff('us', viewed_signup_at, started_registration_at) / 3.6e9 AS time_signup_to_reg,
    date_diff('us', started_registration_at, kyc_completed_at) / 3.6e9 AS time_reg_to_kyc,
    date_diff('us', kyc_completed_at, card_activated_at) / 3.6e9 AS time_kyc_to_card,
    date_diff('us', card_activated_at, first_topup_at) / 3.6e9 AS time_card_to_topup
FROM raw_funnel_events
WHERE user_id IS NOT NULL AND step_name IS NOT NULL AND event_time IS NOT NULL
GROUP BY user_id
