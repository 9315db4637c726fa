-- uses: churn_features
SELECT DISTINCT
    customer_id, last_interaction_at, recency_days, interaction_count_90d, campaign_response_rate
FROM churn_features
JOIN (
    SELECT customer_id, max(interaction_date) AS last_interaction_at
    FROM raw_interactions
    GROUP BY customer_id
) USING (customer_id)
