-- Every record of the master (null sync_id) and of the synchronisation, with normalised contacts.
SELECT
    * REPLACE (
        regexp_replace(lower(email), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS email,
        CASE WHEN length(digits) = 11 THEN digits END AS phone
    )
FROM (
    SELECT *, regexp_replace(phone, '\P{Nd}', '', 'g') AS digits
    FROM (FROM raw_customers UNION ALL BY NAME FROM customer_sync)
)
