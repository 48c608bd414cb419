-- The profiles that users are clustered by.
SELECT user_id, count(*) AS transactions,
    count(*) FILTER (category = 'Groceries') / transactions AS groceries_share,
    count(*) FILTER (category = 'Restaurants') / transactions AS restaurants_share,
    count(*) FILTER (category = 'Transport') / transactions AS transport_share,
    count(*) FILTER (category = 'Online Shopping') / transactions AS online_shopping_share,
    count(*) FILTER (category = 'Travel') / transactions AS travel_share,
    count(*) FILTER (category = 'Subscriptions') / transactions AS subscriptions_share
FROM raw_transactions
WHERE user_id IS NOT NULL AND category
    IN ('Groceries', 'Restaurants', 'Transport', 'Online Shopping', 'Travel', 'Subscriptions')
GROUP BY user_id
