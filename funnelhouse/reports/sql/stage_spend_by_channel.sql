WITH members AS (
    SELECT marketing_channel, stage_order, stage, total_amount_eur::DECIMAL(18, 2) AS amount,
        [true, has_kyc_approved, has_card_activated, has_topup][stage_order] AS reached
    FROM {{ dim_users }}, {{ stages }}
    WHERE marketing_channel IS NOT NULL
)
SELECT marketing_channel, stage_order, stage,
    count(*) FILTER (reached) AS users,
    100 * users / count(*) AS pct_of_first,
    coalesce(sum(amount) FILTER (reached), 0)::DOUBLE AS total_amount_eur,
    total_amount_eur / nullif(users, 0) AS eur_per_user
FROM members
GROUP BY 1, 2, 3
