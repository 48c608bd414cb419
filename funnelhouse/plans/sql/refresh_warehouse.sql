WITH loaded AS MATERIALIZED {{ load_raw_csv }},
activity AS (
    SELECT user_id,
        first(kyc_status ORDER BY kyc_started_at DESC NULLS FIRST, kyc_status DESC)
            FILTER (kyc_status IS NOT NULL) = 'APPROVED' AS approved,
        count(card_activated_at) > 0 AS activated,
        count(transaction_time) > 0 AS topped_up,
        sum(amount_eur::DECIMAL(18, 2)) AS amount
    FROM loaded
    GROUP BY user_id
)
SELECT 'dim_users' AS table_name, date_trunc('month', signup_at)::DATE AS month_start,
    count(*) AS row_count, count(DISTINCT user_id) AS users,
    coalesce(sum(amount), 0)::DOUBLE AS amount_eur,
    count(*) FILTER (approved) AS approved,
    count(*) FILTER (activated) AS activated,
    count(*) FILTER (topped_up) AS topped_up
FROM loaded LEFT JOIN activity USING (user_id)
WHERE feed = 'users'
GROUP BY 2
UNION ALL
SELECT 'fct_transactions', date_trunc('month', transaction_time)::DATE,
    count(*), count(DISTINCT user_id), coalesce(sum(amount_eur::DECIMAL(18, 2)), 0)::DOUBLE,
    NULL, NULL, NULL
FROM loaded
WHERE feed = 'transactions'
GROUP BY 2
UNION ALL
SELECT 'fct_funnel', date_trunc('month', event_time)::DATE,
    count(*), count(DISTINCT user_id), NULL, NULL, NULL, NULL
FROM loaded
WHERE feed = 'funnel_events'
GROUP BY 2
