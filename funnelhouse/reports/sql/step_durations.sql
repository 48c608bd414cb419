SELECT transition_order,
    ['Signup → Registration', 'Registration → KYC', 'KYC → Card', 'Card → Top-up'][transition_order]
        AS transition,
    avg(hours) AS avg_hours
FROM {{ transition_hours }}
GROUP BY transition_order
