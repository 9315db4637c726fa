-- The churn features of every id that the master or the interactions name.
WITH ids AS (
    SELECT customer_id FROM raw_customers UNION SELECT customer_id FROM raw_interactions
), contacts AS (
    SELECT
        customer_id,
        max(interaction_date) AS last_contact,
        count(*) FILTER (interaction_date >= TIMESTAMP '2024-03-03') AS recent,
        nullif(count(campaign_id) FILTER (outcome = 'interested'), 0) / count(campaign_id) AS rate
    FROM raw_interactions
    GROUP BY ALL
), purchases AS (
    SELECT
        customer_id,
        count(*) AS bought,
        max(transaction_date) AS last_purchase,
        sum(amount) FILTER (amount > 0) AS revenue
    FROM raw_transactions
    WHERE transaction_type = 'purchase'
    GROUP BY ALL
), services AS (
    SELECT customer_id, avg(floor(epoch(gap) / 86400)) AS mean_gap
    FROM (
        SELECT customer_id, transaction_date - lag(transaction_date) OVER visits AS gap
        FROM raw_transactions
        WHERE transaction_type = 'service'
        WINDOW visits AS (PARTITION BY customer_id ORDER BY transaction_date)
    )
    GROUP BY ALL
)
SELECT
    customer_id,
    floor(epoch(TIMESTAMP '2024-06-01' - last_contact) / 86400)::BIGINT AS recency_days,
    coalesce(recent, 0) AS interaction_count_90d,
    coalesce(bought, 0) AS purchase_count,
    floor(epoch(TIMESTAMP '2024-06-01' - last_purchase) / 86400)::BIGINT
        AS days_since_last_purchase,
    coalesce(revenue, 0)::DECIMAL(28, 2) AS total_revenue,
    rate AS campaign_response_rate,
    EXISTS (
        FROM raw_transactions AS drive
        WHERE transaction_type = 'test_drive'
            AND drive.customer_id IS NOT DISTINCT FROM ids.customer_id
    )::INTEGER AS has_test_drive,
    mean_gap AS avg_days_between_services
FROM ids
LEFT JOIN contacts USING (customer_id)
LEFT JOIN purchases USING (customer_id)
LEFT JOIN services USING (customer_id)
