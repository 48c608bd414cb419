WITH visits AS (
    SELECT DISTINCT device, step_name, user_id, event_time::DATE - DATE '2024-07-01' AS day_no
    FROM raw_funnel_events JOIN raw_users USING (user_id)
),
grid AS (SELECT DISTINCT device, steps.* FROM raw_users, {{ steps }} AS steps)
SELECT device, step_order, step_name,
    count(*) FILTER (day_no BETWEEN -28 AND -1) / 28 AS avg_before,
    count(*) FILTER (day_no BETWEEN 0 AND 27) / 28 AS avg_after,
    100 * (avg_after - avg_before) / nullif(avg_before, 0) AS change_pct
FROM grid LEFT JOIN visits USING (device, step_name)
WHERE device IS NOT NULL
GROUP BY 1, 2, 3
