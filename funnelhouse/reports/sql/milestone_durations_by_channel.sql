SELECT marketing_channel, leg_order, leg, count(*) AS users, avg(hours) AS avg_hours,
    median(hours) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM (
    SELECT marketing_channel, unnest([1, 2, 3]) AS leg_order,
        unnest(['Signup → KYC', 'KYC → Card', 'Card → First transaction']) AS leg,
        unnest([time_to_kyc_hours, time_kyc_to_card_hours, time_card_to_first_tx_hours]) AS hours
    FROM {{ dim_users }}
)
WHERE marketing_channel IS NOT NULL AND hours IS NOT NULL
GROUP BY ALL
