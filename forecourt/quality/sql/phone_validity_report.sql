-- uses: customer_records
SELECT
    state,
    CASE
        WHEN digits IS NULL THEN 'missing'
        WHEN digits = '' THEN 'no_digits'
        WHEN length(digits) < 11 THEN 'too_short'
        WHEN length(digits) = 11 THEN 'valid'
        ELSE 'too_long'
    END AS status,
    count(*) AS records,
    count(DISTINCT nullif(digits, '')) AS distinct_numbers,
    count(*) / sum(count(*)) OVER (PARTITION BY state) AS share
FROM customer_records
WHERE sync_id IS NULL
GROUP BY state, status
