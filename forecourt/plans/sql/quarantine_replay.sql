-- uses: customer_360, customer_360_upsert, customer_records
WITH facts AS (
    SELECT
        'interactions' AS table_name, interaction_id AS fact_id, customer_id,
        interaction_date AS event_date, loaded_at,
        if(duration_seconds >= 0 AND NOT isnan(duration_seconds), duration_seconds, NULL) AS seconds
    FROM raw_interactions
    UNION ALL BY NAME
    SELECT
        'transactions' AS table_name, transaction_id AS fact_id, customer_id,
        transaction_date AS event_date, loaded_at, amount,
        (transaction_type = 'purchase' AND amount = 0) IS TRUE AS is_free
    FROM raw_transactions
), placed AS (
    SELECT
        *,
        EXISTS (FROM customer_360 WHERE customer_id IS NOT DISTINCT FROM facts.customer_id)
            AS was_clean,
        EXISTS (FROM customer_360_upsert WHERE customer_id IS NOT DISTINCT FROM facts.customer_id)
            AS is_clean
    FROM facts
)
SELECT
    table_name, fact_id, customer_id, event_date, loaded_at,
    CASE WHEN is_clean THEN 'released' WHEN was_clean THEN 'withdrawn' ELSE 'held' END AS status,
    CASE
        WHEN is_clean THEN NULL
        WHEN customer_id IS NULL THEN 'missing_id'
        WHEN customer_id IN (SELECT customer_id FROM customer_records) THEN 'dropped_duplicate'
        ELSE 'unknown_customer'
    END AS reason,
    if(is_clean, seconds, NULL) AS duration_seconds,
    if(is_clean, amount, NULL) AS amount,
    if(is_clean, is_free, NULL) AS amount_flag
FROM placed
WHERE NOT (was_clean AND is_clean)
