SELECT 'event_funnel' AS report, count(*) AS row_count,
    coalesce(sum(users), 0)::DOUBLE AS control_total
FROM {{ event_funnel }}
UNION ALL
SELECT 'step_durations', count(*), coalesce(sum(avg_hours), 0)
FROM {{ step_durations }}
UNION ALL
SELECT 'daily_funnel', count(*), coalesce(sum(viewed_signup), 0)
FROM {{ daily_funnel }}
UNION ALL
SELECT 'user_funnel', count(*), coalesce(sum(users), 0)
FROM {{ user_funnel }}
UNION ALL
SELECT 'activation_by_country', count(*), coalesce(sum(activated), 0)
FROM {{ activation_by_country }}
UNION ALL
SELECT 'activation_by_device', count(*), coalesce(sum(activated), 0)
FROM {{ activation_by_device }}
UNION ALL
SELECT 'kyc_duration_histogram', count(*), coalesce(sum(users), 0)
FROM {{ kyc_duration_histogram }}
UNION ALL
SELECT 'transaction_type_share', count(*), coalesce(sum(transactions), 0)
FROM {{ transaction_type_share }}
UNION ALL
SELECT 'category_amount_box', count(*), coalesce(sum(n), 0)
FROM {{ category_amount_box }}
UNION ALL
SELECT 'monthly_active_users', count(*), coalesce(sum(active_users), 0)
FROM {{ monthly_active_users }}
