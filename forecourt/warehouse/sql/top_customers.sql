-- uses: customer_360, churn_features
WITH totals AS (
    SELECT state, customer_id, sum(total_revenue)::DECIMAL(28, 2) AS total_purchase_amount
    FROM (SELECT DISTINCT customer_id, total_revenue FROM churn_features WHERE total_revenue > 0)
    JOIN customer_360 USING (customer_id)
    GROUP BY ALL
)
SELECT *, (rank() OVER by_spend)::INTEGER AS rank_in_state
FROM totals
WINDOW by_spend AS (PARTITION BY state ORDER BY total_purchase_amount DESC)
QUALIFY rank_in_state <= 3
