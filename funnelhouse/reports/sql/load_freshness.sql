SELECT table_name, load_date, count(*) AS row_count,
    count(*) FILTER (load_date > main_time::DATE + 1) AS late_rows,
    min(main_time)::DATE AS earliest_date, max(main_time)::DATE AS latest_date
FROM (
    SELECT 'raw_users' AS table_name, load_date, signup_at AS main_time FROM raw_users
    UNION ALL SELECT 'raw_kyc', load_date, kyc_started_at FROM raw_kyc
    UNION ALL SELECT 'raw_cards', load_date, card_activated_at FROM raw_cards
    UNION ALL SELECT 'raw_transactions', load_date, transaction_time FROM raw_transactions
    UNION ALL SELECT 'raw_funnel_events', load_date, event_time FROM raw_funnel_events
)
GROUP BY 1, 2
