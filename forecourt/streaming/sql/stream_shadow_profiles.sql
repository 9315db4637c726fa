-- uses: placeholders, official_records
SELECT
    customer_id,
    if(sync_id IS NULL, 'shadow', 'merged') AS status,
    interaction_count,
    first_seen,
    last_seen,
    sync_id,
    email,
    state,
    segment
FROM placeholders
LEFT JOIN official_records USING (customer_id)
