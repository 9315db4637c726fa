-- uses: stream_follow_up_requests, customer_records
WITH addresses AS (FROM customer_records WHERE sync_id IS NOT NULL AND email <> '')
SELECT
    transaction_id,
    customer_id,
    received_at,
    due_at,
    sync_id,
    addresses.email,
    if(sync_id IS NULL, NULL, greatest(received_at, synced_at)) AS ready_at,
    CASE
        WHEN sync_id IS NULL THEN 'waiting' WHEN ready_at <= due_at THEN 'in_time' ELSE 'late'
    END AS status
FROM stream_follow_up_requests AS request LEFT JOIN addresses USING (customer_id)
WHERE request.email IS NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY
        if(synced_at <= received_at, synced_at, NULL) DESC NULLS LAST,
        synced_at,
        if(synced_at <= received_at, -sync_id, sync_id)
) = 1
