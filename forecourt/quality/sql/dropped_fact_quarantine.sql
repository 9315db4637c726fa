-- uses: raw_facts, customer_360
SELECT
    *,
    CASE
        WHEN customer_id IS NULL THEN 'missing_id'
        WHEN customer_id IN (SELECT customer_id FROM raw_customers) THEN 'dropped_duplicate'
        ELSE 'unknown_customer'
    END AS reason
FROM raw_facts AS fact
ANTI JOIN customer_360 AS known ON fact.customer_id IS NOT DISTINCT FROM known.customer_id
