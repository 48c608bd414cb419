SELECT *,
    CASE WHEN count(*) OVER this_week = 7 THEN avg(users) OVER this_week END AS avg_7d,
    CASE
        WHEN count(*) OVER last_week < 7 THEN NULL
        WHEN users > 2 * avg(users) OVER last_week THEN 'spike'
        WHEN users < avg(users) OVER last_week / 2 THEN 'drop'
    END AS alert
FROM {{ daily_series }}
WINDOW
    this_week AS (PARTITION BY step_name ORDER BY event_date ROWS 6 PRECEDING),
    last_week AS (
        PARTITION BY step_name ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
