SELECT user_id, transaction_time, amount_eur, category, merchant_country, transaction_type,
    low / 100 AS fence_low, high / 100 AS fence_high
FROM {{ exact_transactions }} JOIN {{ category_fences }} USING (category)
WHERE amount * 100 NOT BETWEEN low AND high
