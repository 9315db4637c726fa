-- Each id's newest synchronised record.
-- uses: customer_records
SELECT *, min(synced_at) OVER (PARTITION BY customer_id) AS first_synced_at
FROM customer_records
WHERE sync_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY synced_at DESC, sync_id DESC) = 1
