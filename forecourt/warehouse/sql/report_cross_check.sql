-- uses: audit_evidence, channel_response, inactive_customers, top_customers
SELECT *, report_value IS NOT DISTINCT FROM audit_value AS agrees
FROM (
    SELECT
        'service_after_purchase' AS report,
        (SELECT count(*) FROM service_after_purchase)::VARCHAR AS report_value,
        conversion_count::VARCHAR AS audit_value
    FROM audit_evidence
    UNION ALL
    SELECT
        'channel_response',
        (
            SELECT first(channel ORDER BY response_rate_pct DESC, channel)
            FROM channel_response
            WHERE channel IS NOT NULL AND response_rate_pct IS NOT NULL
        ),
        best_channel
    FROM audit_evidence
    UNION ALL
    SELECT
        'inactive_customers',
        (SELECT count(DISTINCT customer_id) FROM inactive_customers)::VARCHAR,
        inactive_count::VARCHAR
    FROM audit_evidence
    UNION ALL
    SELECT
        'top_customers',
        (SELECT min(customer_id) FROM top_customers WHERE state = 'SP' AND rank_in_state = 1),
        top_spender
    FROM audit_evidence
)
