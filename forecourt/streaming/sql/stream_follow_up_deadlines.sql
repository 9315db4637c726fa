-- uses: stream_follow_up_requests
SELECT
    drive.transaction_id,
    test_drive_at,
    min(occurred_at) AS emailed_at,
    epoch(emailed_at - test_drive_at)::BIGINT AS wait_seconds,
    emailed_at IS NOT NULL AS deadline_met
FROM stream_follow_up_requests AS drive
LEFT JOIN valid_deliveries AS sent
    ON sent.transaction_id = drive.transaction_id
    AND event_type = 'email_sent'
    AND occurred_at BETWEEN test_drive_at AND due_at
GROUP BY drive.transaction_id, test_drive_at
