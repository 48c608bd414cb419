SELECT user_id, kyc_completed_at, max(kyc_status) AS kyc_status
FROM raw_kyc
WHERE user_id IS NOT NULL AND kyc_completed_at IS NOT NULL AND raw_kyc.kyc_status IS NOT NULL
GROUP BY user_id, kyc_completed_at
