-- uses: master_records
SELECT
    customer_id,
    nullif(email, '') AS email,
    if(email <> '', first(customer_id) OVER by_age, customer_id) AS survivor_id,
    if(email <> '', count(*) OVER (PARTITION BY email), 1) AS group_size,
    group_size > 1 AS is_duplicate_email
FROM master_records
WHERE customer_id IS NOT NULL
WINDOW by_age AS (PARTITION BY email ORDER BY created_at, customer_id)
