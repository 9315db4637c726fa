-- uses: clean_transactions, customer_360
SELECT
    transaction_id, customer_id, transaction_date, transaction_type, amount, amount_flag,
    email, phone, state, segment
FROM clean_transactions JOIN customer_360 USING (customer_id)
