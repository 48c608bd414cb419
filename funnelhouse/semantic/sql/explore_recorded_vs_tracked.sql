SELECT date_trunc('month', signup_at)::DATE AS signup_month, device,
    count(*) AS users_count,
    count(card_activated_at) AS dim_users_card_activated_users,
    count(*) FILTER (
        user_id IN (SELECT user_id FROM raw_funnel_events WHERE step_name = 'CARD_ACTIVATED')
    ) AS fct_funnel_card_activated_users
FROM {{ dim_users }}
GROUP BY 1, 2
