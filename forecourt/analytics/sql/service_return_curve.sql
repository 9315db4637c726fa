-- uses: clean_transactions, customer_markets
WITH past AS (
    SELECT *, min(transaction_date) FILTER (transaction_type = 'purchase') OVER history AS bought
    FROM clean_transactions
    JOIN customer_markets USING (customer_id)
    WHERE transaction_date < TIMESTAMP '2024-06-01'
    WINDOW history AS (PARTITION BY customer_id)
), buyers AS (
    SELECT
        segment,
        min(transaction_date) FILTER (transaction_type = 'service' AND transaction_date > bought)
            AS back,
        floor(epoch(coalesce(back, TIMESTAMP '2024-06-01') - bought) / 86400)::BIGINT
            AS elapsed_days
    FROM past
    WHERE bought IS NOT NULL
    GROUP BY customer_id, segment, bought
), steps AS (
    SELECT
        segment,
        elapsed_days,
        (sum(count(*)) OVER (PARTITION BY segment ORDER BY elapsed_days DESC))::BIGINT AS at_risk,
        count(back) AS returned
    FROM buyers
    GROUP BY segment, elapsed_days
)
SELECT *, 1 - product(1 - returned / at_risk) OVER so_far AS return_probability
FROM steps
WHERE returned > 0
WINDOW so_far AS (PARTITION BY segment ORDER BY elapsed_days)
