-- uses: clean_interactions
SELECT
    channel,
    count(*) AS linked_interactions,
    count(*) FILTER (outcome = 'interested') AS positive_responses,
    positive_responses / linked_interactions AS response_rate,
    (row_number() OVER (ORDER BY response_rate DESC, channel))::INTEGER AS position
FROM clean_interactions
WHERE campaign_id IS NOT NULL AND channel IS NOT NULL
GROUP BY channel
