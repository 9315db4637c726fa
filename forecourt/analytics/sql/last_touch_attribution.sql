-- uses: clean_interactions, clean_transactions
WITH touches AS (
    SELECT customer_id, interaction_date, min(campaign_id) AS campaign
    FROM clean_interactions
    WHERE campaign_id IS NOT NULL AND interaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    if(interaction_date >= transaction_date - INTERVAL 90 DAY, campaign, NULL) AS campaign_id,
    count(*) AS purchases,
    count(DISTINCT sale.customer_id) AS buyers,
    sum(amount)::DECIMAL(28, 2) AS revenue
FROM clean_transactions AS sale
ASOF LEFT JOIN touches
    ON touches.customer_id = sale.customer_id AND transaction_date >= interaction_date
WHERE transaction_type = 'purchase'
    AND amount > 0
    AND sale.customer_id IS NOT NULL
    AND transaction_date IS NOT NULL
GROUP BY campaign_id
