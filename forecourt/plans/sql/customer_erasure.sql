-- uses: identity_clusters, customer_360, clean_interactions, clean_transactions, churn_features
-- uses: dropped_fact_quarantine
WITH requests AS (
    SELECT DISTINCT customer_id
    FROM raw_interactions
    WHERE customer_id IS NOT NULL
    QUALIFY outcome = 'opt_out'
        AND interaction_date = max(interaction_date) OVER (PARTITION BY customer_id)
), erased AS (
    SELECT customer_id AS id FROM requests
    UNION
    SELECT customer_id FROM identity_clusters
    WHERE master_id IN (SELECT master_id FROM identity_clusters JOIN requests USING (customer_id))
)
SELECT
    id AS customer_id,
    id IN (FROM requests) AS requested,
    (SELECT count(*) FROM customer_360 WHERE customer_id = id) AS profile_rows,
    (SELECT count(*) FROM clean_interactions WHERE customer_id = id) AS interaction_rows,
    (SELECT count(*) FROM clean_transactions WHERE customer_id = id) AS transaction_rows,
    (SELECT count(*) FROM churn_features WHERE customer_id = id) AS feature_rows,
    (SELECT count(*) FROM dropped_fact_quarantine WHERE customer_id = id) AS quarantine_rows
FROM erased
