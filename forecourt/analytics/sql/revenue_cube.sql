-- uses: clean_transactions, customer_markets
SELECT
    grouping(state, segment, month)::INTEGER AS total_level,
    state,
    segment,
    month,
    count(*) AS purchases,
    count(DISTINCT customer_id) AS buyers,
    sum(amount)::DECIMAL(28, 2) AS revenue
FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS month FROM clean_transactions)
JOIN customer_markets USING (customer_id)
WHERE transaction_type = 'purchase' AND amount > 0
GROUP BY CUBE (state, segment, month)
HAVING count(*) > 0
