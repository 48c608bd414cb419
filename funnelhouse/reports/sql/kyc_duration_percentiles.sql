SELECT date_trunc('month', signup_at)::DATE AS signup_month, country, count(*) AS users,
    quantile_cont(time_to_kyc_hours, 0.5) AS p50_hours,
    quantile_cont(time_to_kyc_hours, 0.8) AS p80_hours,
    quantile_cont(time_to_kyc_hours, 0.95) AS p95_hours
FROM {{ dim_users }}
WHERE has_kyc_approved AND time_to_kyc_hours IS NOT NULL AND country IS NOT NULL
GROUP BY ALL
