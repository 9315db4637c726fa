SELECT
    campaign_id,
    CASE
        WHEN listings = 0 THEN 'unknown_campaign'
        WHEN periods = 0 THEN 'no_period'
        WHEN interaction_date IS NULL THEN 'undated'
        WHEN running > 0 THEN 'in_period'
        WHEN ended = periods THEN 'after_end'
        ELSE 'before_start'
    END AS status,
    count(*) AS interactions,
    count(channel) FILTER (same_channel = 0) AS other_channel
FROM raw_interactions AS contact, LATERAL (
    SELECT
        count(*) AS listings,
        count(*) FILTER (start_date <= end_date) AS periods,
        count(*) FILTER (interaction_date BETWEEN start_date AND end_date) AS running,
        count(*) FILTER (start_date <= end_date AND end_date < interaction_date) AS ended,
        count(*) FILTER (listing.channel = contact.channel) AS same_channel
    FROM raw_campaigns AS listing
    WHERE listing.campaign_id = contact.campaign_id
)
WHERE campaign_id IS NOT NULL
GROUP BY ALL
