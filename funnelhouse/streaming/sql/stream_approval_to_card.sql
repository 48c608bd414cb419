SELECT DISTINCT user_id, kyc_completed_at, card_activated_at,
    date_diff('us', kyc_completed_at, card_activated_at) / 3.6e9 AS hours_to_card
FROM raw_kyc JOIN raw_cards USING (user_id)
WHERE kyc_status = 'APPROVED'
    AND card_activated_at BETWEEN kyc_completed_at AND kyc_completed_at + INTERVAL 168 HOURS
