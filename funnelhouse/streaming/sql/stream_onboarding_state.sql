WITH news AS (
    FROM raw_users
    UNION ALL BY NAME FROM raw_kyc
    UNION ALL BY NAME FROM raw_cards
    UNION ALL BY NAME FROM raw_transactions
),
states AS (
    SELECT user_id, min(signup_at) AS signup_at,
        first(news.kyc_status ORDER BY kyc_started_at DESC NULLS FIRST, news.kyc_status DESC)
            FILTER (news.kyc_status IS NOT NULL) AS kyc_status,
        min(card_activated_at) AS card_activated_at,
        min(transaction_time) AS first_transaction_at
    FROM news
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT *,
    CASE
        WHEN first_transaction_at IS NOT NULL THEN 'First top-up'
        WHEN card_activated_at IS NOT NULL THEN 'Card activated'
        WHEN kyc_status = 'APPROVED' THEN 'KYC approved'
        ELSE 'Signed up'
    END AS stage
FROM states
