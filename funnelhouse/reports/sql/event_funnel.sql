SELECT step_order, step_name, users,
    100 * users / nullif(first(users) OVER (ORDER BY step_order), 0) AS pct_of_first
FROM {{ steps }}
LEFT JOIN (
    SELECT step_name, count(DISTINCT user_id) AS users FROM raw_funnel_events GROUP BY step_name
) USING (step_name)
