-- uses: master_records
WITH RECURSIVE records AS (
    FROM master_records WHERE customer_id IS NOT NULL
), holdings AS (
    SELECT *
    FROM (
        SELECT customer_id, 'email ' || email AS contact FROM records WHERE email <> ''
        UNION
        SELECT customer_id, 'phone ' || phone FROM records WHERE phone IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY contact) <= 20
), reachable (origin, customer_id) AS (
    SELECT customer_id, customer_id FROM records
    UNION
    SELECT origin, other.customer_id
    FROM reachable
    JOIN holdings AS own USING (customer_id)
    JOIN holdings AS other USING (contact)
)
SELECT
    origin AS customer_id,
    first(records.customer_id ORDER BY created_at, records.customer_id) AS master_id,
    count(DISTINCT records.customer_id) AS cluster_size
FROM reachable
JOIN records USING (customer_id)
GROUP BY origin
