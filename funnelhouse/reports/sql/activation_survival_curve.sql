WITH observation AS (
    SELECT max(signup_at) AS ends_at
    FROM (SELECT signup_at FROM raw_users UNION ALL SELECT card_activated_at FROM raw_cards)
),
observed AS (
    SELECT device, card_activated_at IS NOT NULL AS activated,
        greatest(0, coalesce(card_activated_at, ends_at)::DATE - signup_at::DATE)::INT AS day_no
    FROM {{ dim_users }}, observation
    WHERE signup_at IS NOT NULL AND device IS NOT NULL
),
days AS (
    SELECT device, days.day_no, count(*) AS at_risk,
        count(*) FILTER (activated AND observed.day_no = days.day_no) AS activations
    FROM (SELECT DISTINCT device, day_no FROM observed WHERE activated) AS days
    JOIN observed USING (device)
    WHERE observed.day_no >= days.day_no
    GROUP BY ALL
)
SELECT *,
    1 - product(1 - activations / at_risk) OVER (PARTITION BY device ORDER BY day_no)
        AS activated_share
FROM days
