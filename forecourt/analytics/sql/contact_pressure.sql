-- uses: clean_interactions
WITH windows AS (
    SELECT
        customer_id,
        count(*) OVER (PARTITION BY customer_id) AS contacts,
        count(*) OVER week AS peak_contacts,
        interaction_date AS peak_at,
        count(DISTINCT campaign_id) OVER week AS peak_campaigns
    FROM clean_interactions
    WHERE customer_id IS NOT NULL AND campaign_id IS NOT NULL AND interaction_date IS NOT NULL
    WINDOW week AS (
        PARTITION BY customer_id
        ORDER BY epoch_us(interaction_date)
        RANGE 7 * 86400000000 - 1 PRECEDING
    )
)
FROM windows
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY peak_contacts DESC, peak_at) = 1
