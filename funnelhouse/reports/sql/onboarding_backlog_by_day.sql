WITH reached AS (
    SELECT user_id, stage_order, greatest(time, signup_at)::DATE AS since
    FROM (
        SELECT user_id, signup_at, unnest([1, 2, 3, 4]) AS stage_order,
            unnest([
                signup_at, if(has_kyc_approved, first_kyc_completed_at, NULL),
                card_activated_at, first_transaction_at
            ]) AS time
        FROM {{ dim_users }}
    )
    WHERE signup_at IS NOT NULL AND time IS NOT NULL
),
days AS (
    SELECT unnest(generate_series(min(since), max(since), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM reached
),
standing AS (
    SELECT snapshot_date, max(stage_order) AS highest, arg_max(since, stage_order) AS since
    FROM days JOIN reached ON since <= snapshot_date
    GROUP BY snapshot_date, user_id
),
grid AS (
    SELECT snapshot_date, unnest([1, 2, 3, 4]) AS stage_order,
        unnest(['Signed up', 'KYC approved', 'Card activated', 'First top-up']) AS stage
    FROM days
)
SELECT grid.snapshot_date, stage_order, stage,
    count(since) AS users,
    count(since) FILTER (since = grid.snapshot_date) AS entered,
    avg(grid.snapshot_date - since) AS avg_days_in_stage
FROM grid LEFT JOIN standing ON standing.snapshot_date = grid.snapshot_date AND highest = stage_order
GROUP BY ALL
