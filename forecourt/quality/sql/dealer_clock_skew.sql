WITH entries AS (
    SELECT
        dealer_code,
        logs.transaction_id,
        count(crm.transaction_id) = 0 AS is_missing,
        epoch(min(logged_at) - min(transaction_date)) AS skew
    FROM dealer_logs AS logs
    LEFT JOIN raw_transactions AS crm ON logs.transaction_id = crm.transaction_id
    GROUP BY ALL
)
SELECT
    dealer_code,
    count(transaction_id) AS transactions,
    count(transaction_id) FILTER (is_missing) AS missing_in_crm,
    count(skew) AS compared,
    median(skew) AS median_skew_seconds,
    count(*) FILTER (abs(skew) > 3600) AS off_by_over_an_hour
FROM entries
GROUP BY dealer_code
