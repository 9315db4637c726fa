-- uses: clean_interactions, clean_transactions
WITH members AS (
    SELECT DISTINCT as_of, customer_id AS id
    FROM generate_series(TIMESTAMP '2023-06-01', TIMESTAMP '2024-06-01', INTERVAL 1 MONTH)
        AS months (as_of)
    JOIN customer_360 ON created_at IS NULL OR created_at < as_of
    WHERE customer_id IS NOT NULL
), business AS (
    SELECT *, floor(epoch(transaction_date - lag(transaction_date) OVER same_kind) / 86400) AS gap
    FROM clean_transactions
    WINDOW same_kind AS (PARTITION BY customer_id, transaction_type ORDER BY transaction_date)
)
SELECT
    as_of,
    id AS customer_id,
    floor(epoch(as_of - last_contact) / 86400)::BIGINT AS recency_days,
    recent AS interaction_count_90d,
    bought AS purchase_count,
    floor(epoch(as_of - last_purchase) / 86400)::BIGINT AS days_since_last_purchase,
    coalesce(revenue, 0)::DECIMAL(28, 2) AS total_revenue,
    rate AS campaign_response_rate,
    (drives > 0)::INTEGER AS has_test_drive,
    mean_gap AS avg_days_between_services,
    CASE WHEN as_of <= TIMESTAMP '2023-12-01' THEN later = 0 END AS went_inactive
FROM members, LATERAL (
    SELECT
        max(interaction_date) AS last_contact,
        count(*) FILTER (interaction_date >= as_of - INTERVAL 90 DAY) AS recent,
        nullif(count(campaign_id) FILTER (outcome = 'interested'), 0) / count(campaign_id) AS rate
    FROM clean_interactions
    WHERE customer_id = id AND interaction_date < as_of
), LATERAL (
    SELECT
        count(*) FILTER (transaction_type = 'purchase') AS bought,
        max(transaction_date) FILTER (transaction_type = 'purchase') AS last_purchase,
        sum(amount) FILTER (transaction_type = 'purchase' AND amount > 0) AS revenue,
        count(*) FILTER (transaction_type = 'test_drive') AS drives,
        avg(gap) FILTER (transaction_type = 'service') AS mean_gap
    FROM business
    WHERE customer_id = id AND transaction_date < as_of
), LATERAL (
    SELECT count(*) AS later
    FROM clean_interactions
    WHERE customer_id = id
        AND interaction_date >= as_of
        AND interaction_date < as_of + INTERVAL 180 DAY
)
