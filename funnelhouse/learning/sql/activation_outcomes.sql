-- The rows that the activation model scores, without the score.
SELECT user_id, if(signup_at < '2024-12-01', 'train', 'test') AS split,
    card_activated_at IS NOT NULL AS activated
FROM {{ dim_users }}
WHERE signup_at IS NOT NULL
