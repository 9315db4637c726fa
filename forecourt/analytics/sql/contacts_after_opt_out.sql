-- uses: clean_interactions
SELECT
    campaign_id,
    count(*) AS contacts,
    count(DISTINCT customer_id) AS customers,
    max(interaction_date) AS last_contact_at
FROM clean_interactions AS contact
SEMI JOIN clean_interactions AS refusal
    ON refusal.customer_id = contact.customer_id
    AND refusal.outcome = 'opt_out'
    AND refusal.interaction_date < contact.interaction_date
WHERE campaign_id IS NOT NULL
GROUP BY campaign_id
