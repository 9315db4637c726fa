-- uses: customer_360
WITH visitors AS (
    SELECT
        CASE
            WHEN customer_id IN (SELECT customer_id FROM customer_360) THEN 'kept'
            WHEN customer_id IN (SELECT customer_id FROM raw_customers) THEN 'duplicate'
            ELSE 'unknown'
        END AS population,
        customer_id IN (
            SELECT customer_id FROM raw_transactions WHERE transaction_type = 'purchase'
        ) AS is_buyer,
        count(*) AS contacts,
        max(interaction_date) < TIMESTAMP '2023-12-04' AS is_inactive,
        count(campaign_id) AS linked,
        count(campaign_id) FILTER (outcome = 'interested') AS positive
    FROM raw_interactions
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    population,
    count(*) AS customers,
    sum(contacts)::BIGINT AS interactions,
    sum(contacts) / (SELECT sum(contacts) FROM visitors) AS interaction_share,
    count(*) FILTER (is_inactive) / count(*) AS inactive_share,
    count(*) FILTER (is_buyer) / count(*) AS buyer_share,
    sum(positive) / nullif(sum(linked), 0) AS response_rate
FROM visitors
GROUP BY population
