-- uses: clean_transactions, churn_features
WITH entries AS (
    SELECT customer_id, amount FROM clean_transactions
    WHERE transaction_type = 'purchase' AND amount > 0
    UNION ALL BY NAME
    SELECT customer_id, total_revenue, 1 AS feature FROM churn_features
), sums AS (
    SELECT
        if(grouping(customer_id) = 1, 'total', 'customer') AS scope,
        customer_id,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS fact_revenue,
        coalesce(sum(total_revenue), 0)::DECIMAL(28, 2) AS feature_revenue,
        count(feature) AS feature_rows
    FROM entries
    GROUP BY ROLLUP (customer_id)
)
SELECT *, abs(fact_revenue - feature_revenue)::DECIMAL(28, 2) AS discrepancy
FROM sums
WHERE scope = 'total' OR fact_revenue <> feature_revenue
