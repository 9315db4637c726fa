-- uses: clean_interactions, clean_transactions, churn_features
WITH stored (table_name, moment, customer_id, amount, cells) AS (
    SELECT 'customer_360', NULL, customer_id, 0, [UNPACK(COLUMNS(*)::TEXT)]
    FROM customer_360
    UNION ALL
    SELECT 'clean_interactions', interaction_date, customer_id, 0, [UNPACK(COLUMNS(*)::TEXT)]
    FROM clean_interactions
    UNION ALL
    SELECT 'clean_transactions', transaction_date, customer_id, amount, [UNPACK(COLUMNS(*)::TEXT)]
    FROM clean_transactions
    UNION ALL
    SELECT 'churn_features', NULL, customer_id, total_revenue, [UNPACK(COLUMNS(*)::TEXT)]
    FROM churn_features
)
SELECT
    table_name,
    date_trunc('month', moment)::DATE AS month,
    count(*) AS row_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(len(cells) - list_count(cells))::BIGINT AS null_cells,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total
FROM stored
GROUP BY ALL
