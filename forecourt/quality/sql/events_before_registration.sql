-- uses: raw_facts
SELECT
    customer_id,
    registered_at,
    count(*) FILTER (table_name = 'interactions') AS early_interactions,
    count(*) FILTER (table_name = 'transactions') AS early_transactions,
    min(event_date) AS first_event_at,
    floor(epoch(registered_at - min(event_date)) / 86400)::BIGINT AS lead_days
FROM (SELECT customer_id, min(created_at) AS registered_at FROM raw_customers GROUP BY ALL)
JOIN raw_facts USING (customer_id)
WHERE event_date < registered_at
GROUP BY customer_id, registered_at
