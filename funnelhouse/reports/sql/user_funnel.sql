SELECT stage_order, stage,
    count(user_id) FILTER ([true, has_kyc_approved, has_card_activated, has_topup][stage_order])
        AS users,
    100 * users / nullif(count(user_id), 0) AS pct_of_first
FROM {{ stages }} LEFT JOIN {{ dim_users }} ON true
GROUP BY stage_order, stage
