-- uses: customer_records
WITH records AS (
    SELECT *, (email, phone, birth_date, created_at, state, segment) AS profile
    FROM customer_records
    WHERE sync_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, synced_at ORDER BY sync_id DESC) = 1
), changes AS (
    FROM records
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY customer_id ORDER BY synced_at)
)
SELECT
    customer_id,
    email,
    phone,
    birth_date,
    created_at,
    state,
    segment,
    synced_at AS valid_from,
    lead(synced_at) OVER (PARTITION BY customer_id ORDER BY synced_at) AS valid_to
FROM changes
