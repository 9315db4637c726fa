-- The raw master with normalised contacts.
-- uses: customer_records
SELECT customer_id, email, phone, birth_date, created_at, state, segment
FROM customer_records
WHERE sync_id IS NULL
