-- Each id whose last dated interaction is over 180 days before the as-of time.
-- uses: clean_interactions
SELECT
    customer_id,
    floor(epoch(TIMESTAMP '2024-06-01' - max(interaction_date)) / 86400)::BIGINT AS silence
FROM clean_interactions
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING max(interaction_date) < TIMESTAMP '2023-12-04'
