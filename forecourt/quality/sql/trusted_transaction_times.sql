WITH crm AS (
    SELECT transaction_id, min(transaction_date) AS crm_time FROM raw_transactions GROUP BY ALL
), dealer AS (
    SELECT transaction_id, min(logged_at) AS dealer_time FROM dealer_logs GROUP BY ALL
)
SELECT
    transaction_id,
    CASE
        WHEN crm.transaction_id IS NULL THEN 'dealer'
        WHEN dealer.transaction_id IS NULL THEN 'crm'
        ELSE 'both'
    END AS found_in,
    crm_time,
    dealer_time,
    coalesce(crm_time, dealer_time) AS trusted_time,
    CASE
        WHEN crm_time IS NOT NULL THEN 'crm'
        WHEN dealer_time IS NOT NULL THEN 'dealer'
    END AS time_source
FROM crm
FULL JOIN dealer USING (transaction_id)
WHERE transaction_id IS NOT NULL
