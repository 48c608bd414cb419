SELECT source_time::DATE AS milestone_date, step_name,
    count(*) AS milestones, count(event_time) AS tracked, tracked / milestones AS coverage
FROM (
    SELECT user_id, step_name, min(event_time) AS source_time
    FROM {{ milestones_to_events }}
    WHERE step_name <> 'FIRST_TOPUP'
    GROUP BY ALL
)
LEFT JOIN {{ first_step_events }} USING (user_id, step_name)
GROUP BY 1, 2
