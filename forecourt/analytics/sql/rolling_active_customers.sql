-- uses: clean_interactions
WITH calendar (midnight) AS (
    FROM generate_series(TIMESTAMP '2023-06-01', TIMESTAMP '2024-06-01', INTERVAL 1 DAY)
), customers AS (
    SELECT midnight, customer_id, max(interaction_date) AS latest
    FROM calendar
    LEFT JOIN clean_interactions ON interaction_date < midnight
    GROUP BY ALL
)
SELECT
    midnight::DATE AS as_of_day,
    count(customer_id) AS seen_customers,
    count(customer_id) FILTER (latest >= midnight - INTERVAL 90 DAY) AS active_90d,
    count(customer_id) FILTER (latest < midnight - INTERVAL 180 DAY) AS inactive_180d
FROM customers
GROUP BY midnight
