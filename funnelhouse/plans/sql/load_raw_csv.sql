SELECT file_id, line_no, feed,
    content['user_id']::BIGINT AS user_id,
    content['signup_at']::TIMESTAMP AS signup_at,
    content['country'] AS country,
    content['device'] AS device,
    content['marketing_channel'] AS marketing_channel,
    content['kyc_started_at']::TIMESTAMP AS kyc_started_at,
    content['kyc_completed_at']::TIMESTAMP AS kyc_completed_at,
    content['kyc_status'] AS kyc_status,
    content['card_activated_at']::TIMESTAMP AS card_activated_at,
    content['card_type'] AS card_type,
    content['transaction_time']::TIMESTAMP AS transaction_time,
    content['amount_eur']::DOUBLE AS amount_eur,
    content['category'] AS category,
    content['merchant_country'] AS merchant_country,
    content['transaction_type'] AS transaction_type,
    content['step_order']::BIGINT AS step_order,
    content['step_name'] AS step_name,
    content['event_time']::TIMESTAMP AS event_time
FROM {{ checked_lines }}
WHERE reason IS NULL
