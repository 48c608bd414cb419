WITH users AS (SELECT * FROM {{ dim_users }} WHERE country IS NOT NULL),
members AS (
    SELECT 'all' AS cohort, * FROM users
    UNION ALL
    SELECT 'last_30_days', * FROM users
    WHERE signup_at::DATE >= (SELECT max(signup_at)::DATE - 29 FROM raw_users)
),
rates AS (
    SELECT cohort, country, count(*) AS n, count(card_activated_at) AS activated,
        activated / n AS p, 1.96::DOUBLE AS z,
        z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS margin
    FROM members
    GROUP BY cohort, country
)
SELECT cohort, country, n AS users, activated, p AS activation_rate,
    if(p = 0, 0, (p + z * z / (2 * n) - margin) / (1 + z * z / n)) AS rate_low,
    if(p = 1, 1, (p + z * z / (2 * n) + margin) / (1 + z * z / n)) AS rate_high
FROM rates
