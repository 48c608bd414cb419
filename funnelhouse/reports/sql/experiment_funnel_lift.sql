WITH members AS (
    SELECT experiment, user_id, any_value(arm) AS only_arm, min(assigned_at) AS since
    FROM experiment_assignments
    WHERE user_id IS NOT NULL AND arm IS NOT NULL AND assigned_at IS NOT NULL
    GROUP BY experiment, user_id
    HAVING count(DISTINCT arm) = 1
),
arms AS (
    SELECT experiment, only_arm AS arm, steps.step_order, count(*) AS users,
        count(*) FILTER (EXISTS (
            SELECT 1 FROM raw_funnel_events AS events
            WHERE events.user_id = members.user_id AND events.step_name = steps.step_name
                AND event_time >= since
        )) AS converted,
        converted / users AS conversion
    FROM members, {{ steps }} AS steps
    WHERE steps.step_order > 1
    GROUP BY 1, 2, 3
),
compared AS (
    SELECT arms.*, arms.conversion - base.conversion AS lift,
        (arms.converted + base.converted) / (arms.users + base.users) AS pooled,
        1 / arms.users + 1 / base.users AS spread
    FROM arms
    LEFT JOIN arms AS base
        ON base.experiment = arms.experiment AND base.step_order = arms.step_order
        AND base.arm = 'control' AND arms.arm <> 'control'
)
SELECT * EXCLUDE (pooled, spread), lift / nullif(sqrt(pooled * (1 - pooled) * spread), 0) AS z_score
FROM compared
