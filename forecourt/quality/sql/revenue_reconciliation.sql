-- uses: customer_360
WITH purchases AS (
    SELECT
        *,
        (SELECT count(*) FROM raw_customers WHERE customer_id IS NOT DISTINCT FROM t.customer_id)
            AS records,
        (SELECT count(*) FROM customer_360 WHERE customer_id IS NOT DISTINCT FROM t.customer_id)
            AS profiles
    FROM raw_transactions AS t
    WHERE transaction_type = 'purchase' AND amount > 0
), months AS (
    SELECT
        date_trunc('month', transaction_date)::DATE AS month,
        sum(amount) AS raw_revenue,
        sum(if(records = 0, amount, 0)) AS unknown_revenue,
        sum(if(records > 0 AND profiles = 0, amount, 0)) AS duplicate_revenue,
        sum(if(profiles > 0, amount, 0)) AS clean_revenue,
        sum(if(profiles > 0 AND customer_id IS NULL, amount, 0)) AS unassigned_revenue,
        sum(if(profiles > 1 AND customer_id IS NOT NULL, amount * (profiles - 1), 0))
            AS doubled_revenue,
        clean_revenue - unassigned_revenue + doubled_revenue AS feature_revenue
    FROM purchases
    GROUP BY month
)
SELECT month, COLUMNS('_revenue$')::DECIMAL(28, 2) FROM months
