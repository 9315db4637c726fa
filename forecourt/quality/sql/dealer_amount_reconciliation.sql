WITH crm AS (
    FROM raw_transactions
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY loaded_at DESC NULLS LAST, amount DESC NULLS LAST, transaction_type DESC NULLS LAST
    ) = 1
), logged AS (
    FROM dealer_logs
    QUALIFY row_number() OVER (PARTITION BY dealer_code, transaction_id ORDER BY log_id DESC) = 1
), pairs AS (
    SELECT
        dealer_code,
        transaction_id,
        logged.transaction_type <> crm.transaction_type AS other_type,
        logged.amount - crm.amount AS difference,
        (logged.transaction_type IS NULL) <> (crm.transaction_type IS NULL)
            OR (logged.amount IS NULL) <> (crm.amount IS NULL) AS half_known
    FROM logged JOIN crm USING (transaction_id)
)
SELECT
    dealer_code,
    count(transaction_id) AS compared,
    count(*) FILTER (other_type) AS type_mismatches,
    count(*) FILTER (difference <> 0) AS amount_mismatches,
    count(*) FILTER (half_known) AS one_sided,
    count(*) FILTER (other_type OR difference <> 0 OR half_known) AS disagreeing,
    coalesce(sum(difference), 0)::DECIMAL(28, 2) AS net_difference,
    coalesce(sum(abs(difference)), 0)::DECIMAL(28, 2) AS absolute_difference
FROM (SELECT DISTINCT dealer_code FROM dealer_logs) LEFT JOIN pairs USING (dealer_code)
GROUP BY dealer_code
