-- uses: clean_interactions
WITH members AS (
    SELECT
        customer_id,
        date_trunc('month', min(created_at))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customer_360
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, date_trunc('month', interaction_date))::INTEGER
        AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention
FROM members
JOIN clean_interactions USING (customer_id)
WHERE interaction_date >= cohort_month AND interaction_date < TIMESTAMP '2024-06-01'
GROUP BY cohort_month, months_since, cohort_size
