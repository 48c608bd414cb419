-- Quartiles and fences of the six most frequent categories, in cents.
SELECT category,
    quantile_cont((amount * 100)::DOUBLE, 0.25) AS lower_quartile,
    quantile_cont((amount * 100)::DOUBLE, 0.5) AS middle,
    quantile_cont((amount * 100)::DOUBLE, 0.75) AS upper_quartile,
    lower_quartile - 1.5 * (upper_quartile - lower_quartile) AS low,
    upper_quartile + 1.5 * (upper_quartile - lower_quartile) AS high
FROM {{ exact_transactions }}
WHERE category IS NOT NULL
GROUP BY category
ORDER BY count(*) DESC, category
LIMIT 6
