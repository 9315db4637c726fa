-- uses: clean_interactions
WITH in_period AS (
    FROM clean_interactions AS contact
    SEMI JOIN raw_campaigns AS listing
        ON listing.campaign_id = contact.campaign_id
        AND interaction_date BETWEEN start_date AND end_date
)
SELECT
    campaign_id,
    count(interaction_date) AS contacts,
    count(*) FILTER (outcome = 'interested') AS positive_responses,
    count(DISTINCT customer_id) AS customers_reached,
    count(DISTINCT customer_id) FILTER (outcome = 'interested') AS customers_interested,
    positive_responses / nullif(contacts, 0) AS response_rate,
    avg(duration_seconds) AS mean_duration_seconds
FROM (SELECT DISTINCT campaign_id FROM raw_campaigns WHERE campaign_id IS NOT NULL)
LEFT JOIN in_period USING (campaign_id)
GROUP BY campaign_id
