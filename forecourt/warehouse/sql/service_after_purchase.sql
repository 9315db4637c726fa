-- uses: clean_transactions
SELECT
    customer_id,
    bought AS first_purchase_date,
    min(transaction_date) AS first_service_after_purchase_date
FROM (
    SELECT *, min(transaction_date) FILTER (transaction_type = 'purchase') OVER history AS bought
    FROM clean_transactions
    WHERE customer_id IS NOT NULL
    WINDOW history AS (PARTITION BY customer_id)
)
WHERE transaction_type = 'service'
    AND transaction_date > bought
    AND epoch(transaction_date - bought) <= 365 * 86400
GROUP BY ALL
