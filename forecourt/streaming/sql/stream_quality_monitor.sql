SELECT
    loaded_at::DATE AS load_day,
    count(*) AS row_count,
    count(*) FILTER (is_known IS NULL) AS orphan_count,
    count(*) FILTER (customer_id IS NULL) AS missing_customer_ids,
    count(*) FILTER (interaction_date IS NULL) AS undated,
    count(*) FILTER (duration_seconds < 0) AS negative_durations,
    count(*) FILTER (loaded_at > interaction_date + INTERVAL 2 HOUR) AS late_rows,
    orphan_count > 0.15 * row_count AS alert
FROM raw_interactions
LEFT JOIN (SELECT DISTINCT customer_id AS id, true AS is_known FROM raw_customers)
    ON customer_id IS NOT DISTINCT FROM id
GROUP BY load_day
