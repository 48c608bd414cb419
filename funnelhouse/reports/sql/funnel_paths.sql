SELECT path, path_length, count(*) AS users, 100 * users / sum(users) OVER () AS pct_of_users,
    avg(hours) AS avg_hours
FROM (
    SELECT string_agg(step_name, '>' ORDER BY event_time, step_order) AS path,
        count(*)::INT AS path_length,
        date_diff('us', min(event_time), max(event_time)) / 3.6e9 AS hours
    FROM {{ first_step_events }}
    GROUP BY user_id
)
GROUP BY path, path_length
