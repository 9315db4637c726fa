-- Both raw fact tables under common names.
SELECT
    'interactions' AS table_name,
    interaction_id AS fact_id,
    customer_id,
    interaction_date AS event_date,
    loaded_at
FROM raw_interactions
UNION ALL
SELECT 'transactions', transaction_id, customer_id, transaction_date, loaded_at
FROM raw_transactions
