SELECT
    row_number() OVER (
        ORDER BY user_id, transaction_time, amount_eur, category, merchant_country, transaction_type
    )::INT AS row_no,
    *
FROM {{ fct_transactions }}
QUALIFY row_no <= 5
