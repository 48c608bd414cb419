SELECT merchant_country, category, count(*) AS n,
    quantile_cont(ln(amount_eur), 0.25) AS q1_log,
    quantile_cont(ln(amount_eur), 0.5) AS median_log,
    quantile_cont(ln(amount_eur), 0.75) AS q3_log,
    exp(avg(ln(amount_eur))) AS geometric_mean_eur
FROM raw_transactions
WHERE transaction_type = 'CARD_PAYMENT' AND amount_eur > 0
    AND merchant_country IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
