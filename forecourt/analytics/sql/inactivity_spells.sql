-- uses: clean_interactions
WITH silences AS (
    SELECT
        customer_id,
        interaction_date AS silent_since,
        lead(interaction_date) OVER history AS returned_at,
        lead(min(channel)) OVER history AS return_channel,
        epoch(coalesce(returned_at, TIMESTAMP '2024-06-01') - silent_since) / 86400 AS length
    FROM clean_interactions
    WHERE customer_id IS NOT NULL AND interaction_date < TIMESTAMP '2024-06-01'
    GROUP BY customer_id, interaction_date
    WINDOW history AS (PARTITION BY customer_id ORDER BY interaction_date)
)
SELECT customer_id, silent_since, returned_at, floor(length)::BIGINT AS silent_days, return_channel
FROM silences
WHERE length > 180
