-- uses: raw_facts, customer_360
SELECT
    table_name,
    loaded_at::DATE AS load_day,
    count(*) AS rows_read,
    count(*) FILTER (is_kept) AS rows_stored,
    count(*) FILTER (NOT is_kept) AS rows_rejected,
    count(*) FILTER (is_kept AND event_date::DATE < loaded_at::DATE) AS late_rows
FROM (
    SELECT
        *,
        EXISTS (FROM customer_360 WHERE customer_id IS NOT DISTINCT FROM fact.customer_id)
            AS is_kept
    FROM raw_facts AS fact
)
GROUP BY ALL
