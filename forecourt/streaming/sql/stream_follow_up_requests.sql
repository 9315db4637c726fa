-- uses: valid_deliveries, customer_360
SELECT
    transaction_id,
    customer_id,
    (SELECT min(email) FROM customer_360 WHERE customer_id = drive.customer_id AND email <> '')
        AS email,
    occurred_at AS test_drive_at,
    occurred_at + INTERVAL 2 HOUR AS due_at,
    received_at,
    received_at > due_at AS already_late
FROM valid_deliveries AS drive
WHERE event_type = 'test_drive'
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, delivery_id) = 1
