-- uses: clean_transactions
WITH drives AS (
    SELECT
        drive.customer_id,
        drive.transaction_date AS driven_at,
        floor(min(epoch(purchase.transaction_date - drive.transaction_date)) / 86400) AS wait
    FROM clean_transactions AS drive
    LEFT JOIN clean_transactions AS purchase
        ON purchase.customer_id = drive.customer_id
        AND purchase.transaction_type = 'purchase'
        AND purchase.transaction_date > drive.transaction_date
        AND purchase.transaction_date <= drive.transaction_date + INTERVAL 30 DAY
    WHERE drive.transaction_type = 'test_drive'
    GROUP BY ALL
)
SELECT
    date_trunc('month', driven_at)::DATE AS month,
    count(*) AS test_drives,
    count(wait) AS converted,
    converted / test_drives AS conversion_rate,
    median(wait) AS median_days_to_purchase
FROM drives
WHERE customer_id IS NOT NULL AND driven_at IS NOT NULL
GROUP BY month
