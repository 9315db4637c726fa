SELECT
    (SELECT count(*) FROM raw_interactions) AS interaction_count,
    count(*) AS orphan_count,
    count(DISTINCT customer_id) AS unknown_ids
FROM raw_interactions AS fact
ANTI JOIN raw_customers AS known ON fact.customer_id IS NOT DISTINCT FROM known.customer_id
