SELECT *, if(transaction_id IS NULL, 1, count(*) OVER (PARTITION BY transaction_id)) AS arrivals
FROM raw_transactions
QUALIFY transaction_id IS NULL OR row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY
        loaded_at DESC, customer_id DESC, transaction_date DESC, transaction_type DESC, amount DESC
) = 1
