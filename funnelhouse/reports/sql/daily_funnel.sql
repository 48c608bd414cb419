SELECT event_time::DATE AS event_date,
    count(DISTINCT user_id) FILTER (step_name = 'VIEWED_SIGNUP') AS viewed_signup,
    count(DISTINCT user_id) FILTER (step_name = 'STARTED_REGISTRATION') AS started_registration,
    count(DISTINCT user_id) FILTER (step_name = 'KYC_COMPLETED') AS kyc_completed,
    count(DISTINCT user_id) FILTER (step_name = 'CARD_ACTIVATED') AS card_activated,
    count(DISTINCT user_id) FILTER (step_name = 'FIRST_TOPUP') AS first_topup
FROM raw_funnel_events
WHERE event_time IS NOT NULL AND step_name IS NOT NULL
GROUP BY 1
