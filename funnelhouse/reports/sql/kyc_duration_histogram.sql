WITH durations AS (
    SELECT time_to_kyc_hours AS hours
    FROM {{ dim_users }}
    WHERE has_kyc_approved AND time_to_kyc_hours IS NOT NULL
),
bounds AS (
    SELECT if(min(hours) = max(hours), 0.5, 0) AS padding,
        min(hours) - padding AS lo, max(hours) + padding AS hi, (hi - lo) / 30 AS width
    FROM durations
    HAVING count(*) > 0
),
bins AS (
    SELECT bin::INT AS bin, lo + bin * width AS bin_start,
        if(bin = 29, hi, lo + (bin + 1) * width) AS bin_end
    FROM bounds, range(30) AS numbers(bin)
)
SELECT bins.*, count(hours) AS users
FROM bins LEFT JOIN durations ON hours >= bin_start AND (hours < bin_end OR bin = 29)
GROUP BY ALL
