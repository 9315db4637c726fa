-- uses: service_after_purchase, silent_customers, interaction_channel_response
WITH best AS (
    FROM interaction_channel_response WHERE position = 1
), spender AS (
    SELECT customer_id, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS spent
    FROM clean_transactions
    WHERE transaction_type = 'purchase'
        AND customer_id IN (SELECT customer_id FROM customer_360 WHERE state = 'SP')
    GROUP BY customer_id
    ORDER BY spent DESC, customer_id
    LIMIT 1
)
SELECT
    (SELECT count(*) FROM service_after_purchase) AS conversion_count,
    (SELECT count(*) FROM silent_customers) AS inactive_count,
    (SELECT channel FROM best) AS best_channel,
    (SELECT response_rate FROM best) AS best_channel_rate,
    (SELECT customer_id FROM spender) AS top_spender,
    (SELECT spent FROM spender) AS top_spender_amount
