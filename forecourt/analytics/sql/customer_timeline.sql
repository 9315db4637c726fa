-- uses: clean_interactions, clean_transactions
WITH facts (customer_id, event_at, source, event_id, detail, revenue) AS (
    SELECT customer_id, interaction_date, 'interaction', interaction_id, outcome, 0
    FROM clean_interactions
    UNION ALL
    SELECT
        customer_id,
        transaction_date,
        'transaction',
        transaction_id,
        transaction_type,
        if(transaction_type = 'purchase' AND amount > 0, amount, 0)
    FROM clean_transactions
)
SELECT
    customer_id,
    row_number() OVER history AS position,
    event_at,
    source,
    event_id,
    detail,
    revenue,
    floor(epoch(event_at - lag(event_at) OVER history) / 86400)::BIGINT AS days_since_previous,
    (sum(revenue) OVER history)::DECIMAL(28, 2) AS running_revenue
FROM facts
WHERE customer_id IS NOT NULL AND event_at IS NOT NULL
WINDOW history AS (
    PARTITION BY customer_id
    ORDER BY event_at, source, event_id, detail, revenue
    ROWS UNBOUNDED PRECEDING
)
