WITH records AS (
    SELECT 'customers' AS table_name, customer_id AS id, r::VARCHAR AS version
    FROM raw_customers AS r
    UNION ALL
    SELECT 'interactions', interaction_id, r::VARCHAR
    FROM (SELECT * EXCLUDE (loaded_at) FROM raw_interactions) AS r
    UNION ALL
    SELECT 'transactions', transaction_id, r::VARCHAR
    FROM (SELECT * EXCLUDE (loaded_at) FROM raw_transactions) AS r
    UNION ALL
    SELECT 'campaigns', campaign_id, r::VARCHAR
    FROM raw_campaigns AS r
), ids AS (
    SELECT table_name, id, count(*) AS size, count(DISTINCT version) AS versions
    FROM records
    GROUP BY ALL
)
SELECT
    table_name,
    coalesce(sum(size), 0)::BIGINT AS row_count,
    coalesce(sum(size) FILTER (id IS NULL), 0)::BIGINT AS null_key_rows,
    count(id) AS distinct_keys,
    count(id) FILTER (size > 1) AS repeated_keys,
    count(id) FILTER (versions > 1) AS conflicting_keys,
    coalesce(sum(size - versions) FILTER (id IS NOT NULL), 0)::BIGINT AS surplus_copies
FROM unnest(['customers', 'interactions', 'transactions', 'campaigns']) AS inputs (table_name)
LEFT JOIN ids USING (table_name)
GROUP BY table_name
