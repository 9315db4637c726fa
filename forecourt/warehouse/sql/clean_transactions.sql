-- uses: customer_360
SELECT *, (transaction_type = 'purchase' AND amount = 0) IS TRUE AS amount_flag
FROM raw_transactions AS fact
SEMI JOIN customer_360 AS known ON fact.customer_id IS NOT DISTINCT FROM known.customer_id
