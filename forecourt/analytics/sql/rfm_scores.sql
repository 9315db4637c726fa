-- uses: churn_features
WITH buyers AS (
    SELECT DISTINCT customer_id, days_since_last_purchase, purchase_count, total_revenue
    FROM churn_features
    WHERE days_since_last_purchase IS NOT NULL
), worse AS (
    SELECT
        *,
        rank() OVER (ORDER BY days_since_last_purchase DESC) - 1 AS r_score,
        rank() OVER (ORDER BY purchase_count) - 1 AS f_score,
        rank() OVER (ORDER BY total_revenue) - 1 AS m_score
    FROM buyers
)
SELECT
    * EXCLUDE (r_score, f_score, m_score),
    (1 + 5 * COLUMNS('_score$') // count(*) OVER ())::INTEGER
FROM worse
