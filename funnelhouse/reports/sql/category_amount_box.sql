SELECT category, count(amount) AS n,
    lower_quartile / 100 AS q1, middle / 100 AS median, upper_quartile / 100 AS q3,
    least(q1, min(amount_eur) FILTER (amount * 100 BETWEEN low AND high)) AS whisker_low,
    greatest(q3, max(amount_eur) FILTER (amount * 100 BETWEEN low AND high)) AS whisker_high,
    count(*) FILTER (amount * 100 NOT BETWEEN low AND high) AS outliers
FROM {{ exact_transactions }} JOIN {{ category_fences }} USING (category)
GROUP BY category, lower_quartile, middle, upper_quartile
