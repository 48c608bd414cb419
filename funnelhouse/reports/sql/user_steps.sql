-- Every user with each of the five steps, and whether they have an event of it.
SELECT raw_users.*, steps.*,
    EXISTS (
        SELECT 1 FROM raw_funnel_events AS events
        WHERE events.user_id = raw_users.user_id AND events.step_name = steps.step_name
    ) AS reached
FROM raw_users, {{ steps }} AS steps
