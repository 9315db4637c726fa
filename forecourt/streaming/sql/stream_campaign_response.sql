-- uses: clean_interactions
SELECT
    running.channel,
    interaction_date::DATE AS event_day,
    count(*) AS contacts,
    count(*) FILTER (outcome = 'interested') AS positive_responses,
    positive_responses / contacts AS response_rate
FROM clean_interactions AS contact, LATERAL (
    SELECT DISTINCT listing.channel
    FROM raw_campaigns AS listing
    WHERE listing.campaign_id = contact.campaign_id
        AND interaction_date BETWEEN start_date AND end_date
) AS running
GROUP BY running.channel, event_day
