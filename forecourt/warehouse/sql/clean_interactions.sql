-- uses: customer_360
SELECT
    * REPLACE (
        CASE
            WHEN duration_seconds >= 0 AND NOT isnan(duration_seconds) THEN duration_seconds
        END AS duration_seconds
    )
FROM raw_interactions AS fact
SEMI JOIN customer_360 AS known ON fact.customer_id IS NOT DISTINCT FROM known.customer_id
