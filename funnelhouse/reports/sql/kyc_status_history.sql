WITH changes AS (
    SELECT *
    FROM {{ kyc_decisions }}
    QUALIFY kyc_status
        IS DISTINCT FROM lag(kyc_status) OVER (PARTITION BY user_id ORDER BY kyc_completed_at)
)
SELECT user_id, (row_number() OVER in_order)::INT AS version_no, kyc_status,
    kyc_completed_at AS valid_from, lead(kyc_completed_at) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY user_id ORDER BY kyc_completed_at)
