WITH rounded AS (
    SELECT user_id, category,
        round_even(total_amount_eur, 0)::BIGINT AS lifetime,
        round_even(date_diff('us', signup_at, first_kyc_completed_at) / 36e7, 0)::BIGINT AS to_kyc,
        round_even(date_diff('us', first_kyc_completed_at, card_activated_at) / 36e7, 0)::BIGINT
            AS to_card,
        round_even(date_diff('us', card_activated_at, first_transaction_at) / 36e7, 0)::BIGINT
            AS to_first,
        round_even(total, 0)::BIGINT AS spend,
        round_even(total / amounts, 0)::BIGINT AS mean
    FROM {{ dim_users }}
    LEFT JOIN (
        SELECT user_id, category, sum(amount)::DOUBLE AS total, count(amount) AS amounts
        FROM {{ exact_transactions }}
        GROUP BY ALL
    ) USING (user_id)
)
SELECT user_id, category,
    replace(format('€{:,}', lifetime), '€-', '-€') AS dim_users_total_amount_eur,
    format('{:,.1f}', to_kyc / 10) AS time_to_kyc_hours,
    format('{:,.1f}', to_card / 10) AS time_kyc_to_card_hours,
    format('{:,.1f}', to_first / 10) AS time_card_to_first_tx_hours,
    replace(format('€{:,}', spend), '€-', '-€') AS fct_transactions_total_amount_eur,
    replace(format('€{:,}', mean), '€-', '-€') AS avg_transaction_amount_eur
FROM rounded
