-- Each interacting id that the raw master lacks.
SELECT
    customer_id,
    count(*) AS interaction_count,
    min(interaction_date) AS first_seen,
    max(interaction_date) AS last_seen
FROM raw_interactions
ANTI JOIN raw_customers USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
