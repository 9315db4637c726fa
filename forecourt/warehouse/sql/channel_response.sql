-- uses: clean_interactions
SELECT
    channel,
    count(DISTINCT campaign_id) AS campaigns_in_channel,
    sum(linked)::BIGINT AS total_linked_interactions,
    sum(positive)::BIGINT AS positive_responses,
    -- Whole numbers, so that halves go up exactly.
    ((20000 * sum(positive) + sum(linked)) // nullif(2 * sum(linked), 0) * 0.01)::DECIMAL(18, 2)
        AS response_rate_pct
FROM raw_campaigns AS listing, LATERAL (
    SELECT count(interaction_id) AS linked, count(*) FILTER (outcome = 'interested') AS positive
    FROM clean_interactions AS contact
    WHERE contact.campaign_id = listing.campaign_id
        AND interaction_date BETWEEN start_date AND end_date
)
GROUP BY channel
