-- uses: service_after_purchase, channel_response, inactive_customers, top_customers
WITH totals (report, row_count, total) AS (
    SELECT
        'service_after_purchase',
        count(*),
        sum(floor(epoch(first_service_after_purchase_date - first_purchase_date) / 86400))::BIGINT
    FROM service_after_purchase
    UNION ALL
    SELECT 'channel_response', count(*), sum(total_linked_interactions)::BIGINT
    FROM channel_response
    UNION ALL
    SELECT 'inactive_customers', count(*), sum(days_since_last_interaction)::BIGINT
    FROM inactive_customers
    UNION ALL
    SELECT 'top_customers', count(*), sum(total_purchase_amount) FROM top_customers
)
SELECT report, row_count, coalesce(total, 0)::DECIMAL(28, 2) AS control_total FROM totals
