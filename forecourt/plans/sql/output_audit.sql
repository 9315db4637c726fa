-- uses: clean_interactions, clean_transactions, churn_features
WITH figures (check_name, observed, expected) AS (
    SELECT 'unique_emails', count(DISTINCT email), count(*) FROM customer_360
    UNION ALL
    SELECT 'interaction_orphans', count(*), 0
    FROM clean_interactions AS fact
    ANTI JOIN customer_360 AS known ON fact.customer_id IS NOT DISTINCT FROM known.customer_id
    UNION ALL
    SELECT 'transaction_orphans', count(*), 0
    FROM clean_transactions AS fact
    ANTI JOIN customer_360 AS known ON fact.customer_id IS NOT DISTINCT FROM known.customer_id
    UNION ALL
    SELECT 'negative_durations', count(*), 0 FROM clean_interactions WHERE duration_seconds < 0
    UNION ALL
    SELECT 'feature_grain', count(*), (SELECT count(*) FROM customer_360) FROM churn_features
    UNION ALL
    SELECT
        'revenue_reconciled',
        (SELECT coalesce(sum(total_revenue), 0) FROM churn_features),
        coalesce(sum(amount), 0)
    FROM clean_transactions
    WHERE transaction_type = 'purchase' AND amount > 0
)
SELECT
    check_name,
    observed::DECIMAL(28, 2) AS observed,
    expected::DECIMAL(28, 2) AS expected,
    observed = expected AS passed
FROM figures
