-- uses: clean_interactions, clean_transactions, customer_markets
SELECT
    segment,
    count(*) AS customers,
    count(interest_at) AS interested,
    count(drive_at) AS test_driven,
    count(purchase_at) AS purchased,
    count(service_at) AS serviced
FROM (SELECT customer_id AS id, segment FROM customer_markets), LATERAL (
    SELECT min(interaction_date) AS interest_at
    FROM clean_interactions
    WHERE customer_id = id AND outcome = 'interested'
), LATERAL (
    SELECT min(transaction_date) AS drive_at
    FROM clean_transactions
    WHERE customer_id = id AND transaction_type = 'test_drive' AND transaction_date > interest_at
), LATERAL (
    SELECT min(transaction_date) AS purchase_at
    FROM clean_transactions
    WHERE customer_id = id AND transaction_type = 'purchase' AND transaction_date > drive_at
), LATERAL (
    SELECT min(transaction_date) AS service_at
    FROM clean_transactions
    WHERE customer_id = id AND transaction_type = 'service' AND transaction_date > purchase_at
)
GROUP BY segment
