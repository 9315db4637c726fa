-- uses: clean_transactions
WITH services AS (
    SELECT
        *,
        floor(epoch(transaction_date - lag(transaction_date) OVER history) / 86400)::BIGINT AS gap
    FROM clean_transactions
    WHERE transaction_type = 'service'
        AND customer_id IS NOT NULL
        AND transaction_date < TIMESTAMP '2024-06-01'
    WINDOW history AS (PARTITION BY customer_id ORDER BY transaction_date)
)
SELECT
    customer_id,
    count(*) AS service_count,
    avg(gap) AS mean_gap_days,
    stddev_samp(gap) AS stddev_gap_days,
    max(gap) AS max_gap_days,
    floor(epoch(TIMESTAMP '2024-06-01' - max(transaction_date)) / 86400)::BIGINT
        AS days_since_last_service,
    days_since_last_service > mean_gap_days AS is_overdue
FROM services
GROUP BY customer_id
HAVING count(*) >= 2
