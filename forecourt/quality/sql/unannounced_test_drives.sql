-- uses: valid_deliveries
SELECT transaction_id, min(customer_id) AS customer_id, min(transaction_date) AS driven_at
FROM raw_transactions
ANTI JOIN (FROM valid_deliveries WHERE event_type = 'test_drive') USING (transaction_id)
WHERE transaction_type = 'test_drive'
    AND transaction_id IS NOT NULL
    AND transaction_date >= (SELECT min(received_at) FROM crm_webhooks)
GROUP BY transaction_id
