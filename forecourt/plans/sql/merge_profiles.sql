-- uses: placeholders, official_records
SELECT
    customer_id,
    email,
    phone,
    birth_date,
    if(sync_id IS NULL, first_seen, created_at) AS created_at,
    state,
    segment,
    CASE
        WHEN sync_id IS NULL THEN 'shadow'
        WHEN placeholders.customer_id IS NULL THEN 'official'
        ELSE 'merged'
    END AS status,
    first_seen,
    coalesce(interaction_count, 0) AS interaction_count,
    floor(epoch(first_synced_at - first_seen) / 86400)::BIGINT AS wait_days
FROM placeholders
FULL JOIN official_records USING (customer_id)
