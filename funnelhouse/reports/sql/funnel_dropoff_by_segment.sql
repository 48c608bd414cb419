WITH counts AS (
    SELECT segment_kind, segment, step_order, step_name, count(*) FILTER (reached) AS users
    FROM {{ user_steps }} UNPIVOT (segment FOR segment_kind IN (country, device, marketing_channel))
    GROUP BY ALL
)
SELECT *,
    100 * users / nullif(first(users) OVER by_step, 0) AS pct_of_first,
    (lag(users) OVER by_step - users) / nullif(lag(users) OVER by_step, 0) AS dropoff_rate
FROM counts
WINDOW by_step AS (PARTITION BY segment_kind, segment ORDER BY step_order)
