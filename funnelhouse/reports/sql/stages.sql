SELECT *
FROM (
    VALUES (1, 'Signed up'), (2, 'KYC approved'), (3, 'Card activated'), (4, 'First top-up')
) AS stages(stage_order, stage)
