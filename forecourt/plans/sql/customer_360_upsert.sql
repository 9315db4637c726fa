-- uses: master_records, official_records
WITH updated AS (
    FROM master_records ANTI JOIN official_records USING (customer_id)
    UNION ALL
    SELECT customer_id, email, phone, birth_date, created_at, state, segment FROM official_records
)
SELECT *, count(*) OVER (PARTITION BY email) > 1 AS is_duplicate_email
FROM updated
QUALIFY row_number() OVER (
    PARTITION BY email ORDER BY created_at, customer_id, phone, birth_date, state, segment
) = 1
