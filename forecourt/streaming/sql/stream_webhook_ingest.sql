-- uses: valid_deliveries
FROM valid_deliveries
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, delivery_id) = 1
