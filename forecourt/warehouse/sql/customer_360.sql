-- uses: master_records
SELECT *, count(*) OVER (PARTITION BY email) > 1 AS is_duplicate_email
FROM master_records
QUALIFY row_number() OVER (
    PARTITION BY email ORDER BY created_at, customer_id, phone, birth_date, state, segment
) = 1
