WITH attempts AS (
    SELECT (row_number() OVER in_order)::INT AS attempt_no, max(kyc_status) AS status,
        lead(status) OVER in_order AS next_status,
        date_diff('us', kyc_started_at, lead(kyc_started_at) OVER in_order) / 3.6e9 AS hours
    FROM raw_kyc
    WHERE user_id IS NOT NULL AND kyc_started_at IS NOT NULL
    GROUP BY user_id, kyc_started_at
    WINDOW in_order AS (PARTITION BY user_id ORDER BY kyc_started_at)
)
SELECT attempt_no, status AS kyc_status, count(*) AS attempts, count(hours) AS retried,
    count(*) FILTER (next_status = 'APPROVED') AS next_approved, avg(hours) AS avg_hours_to_retry
FROM attempts
GROUP BY ALL
