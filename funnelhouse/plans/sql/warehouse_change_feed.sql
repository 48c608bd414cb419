WITH runs AS (
    SELECT 2 AS run, * FROM {{ dim_users }}
    UNION ALL (
        WITH raw_users AS (FROM main.raw_users WHERE load_date < DATE '2025-03-01'),
            raw_kyc AS (FROM main.raw_kyc WHERE load_date < DATE '2025-03-01'),
            raw_cards AS (FROM main.raw_cards WHERE load_date < DATE '2025-03-01'),
            raw_transactions AS (FROM main.raw_transactions WHERE load_date < DATE '2025-03-01')
        SELECT 1, * FROM {{ dim_users }}
    )
),
cells AS (
    SELECT run, user_id, unnest(json_keys(to_json(runs))) AS name,
        generate_subscripts(json_keys(to_json(runs)), 1) AS place,
        unnest(json_extract(to_json(runs), '$.*'))::VARCHAR AS value
    FROM runs
),
changed AS (
    SELECT user_id, string_agg(name, ',' ORDER BY place) AS changed_columns
    FROM (
        SELECT user_id, name, place FROM cells WHERE name <> 'run'
        GROUP BY ALL HAVING count(DISTINCT value) > 1
    )
    GROUP BY user_id
)
SELECT user_id, if(earlier.run IS NULL, 'insert', 'update') AS change_type, changed_columns,
    earlier.kyc_status AS old_kyc_status, later.kyc_status AS new_kyc_status,
    earlier.total_amount_eur AS old_total_amount_eur, later.total_amount_eur AS new_total_amount_eur
FROM (FROM runs WHERE run = 2) AS later
LEFT JOIN (FROM runs WHERE run = 1) AS earlier USING (user_id)
LEFT JOIN changed USING (user_id)
WHERE earlier.run IS NULL OR changed_columns IS NOT NULL
