-- The webhook deliveries whose payload is a complete event.
WITH parsed AS (
    SELECT *, if(json_valid(payload), payload, 'null')::JSON AS event FROM crm_webhooks
), typed AS (
    SELECT
        event ->> '$.event_id' AS event_id,
        event ->> '$.event_type' AS event_type,
        try_strptime(event ->> '$.occurred_at', '%Y-%m-%dT%H:%M:%S') AS occurred_at,
        event ->> '$.data.transaction_id' AS transaction_id,
        event ->> '$.data.customer_id' AS customer_id,
        try_cast(event ->> '$.data.amount' AS DECIMAL(18, 2)) AS amount,
        delivery_id,
        received_at
    FROM parsed
    WHERE regexp_full_match(event ->> '$.occurred_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
)
FROM typed
WHERE event_id IS NOT NULL
    AND event_type IS NOT NULL
    AND occurred_at IS NOT NULL
    AND transaction_id IS NOT NULL
