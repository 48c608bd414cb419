SELECT step_order::BIGINT AS step_order, step_name
FROM (
    VALUES (1, 'VIEWED_SIGNUP'), (2, 'STARTED_REGISTRATION'), (3, 'KYC_COMPLETED'),
        (4, 'CARD_ACTIVATED'), (5, 'FIRST_TOPUP')
) AS steps(step_order, step_name)
