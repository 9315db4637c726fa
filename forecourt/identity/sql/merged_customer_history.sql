-- uses: duplicate_email_crosswalk
WITH owners AS (
    SELECT
        customer_id AS member_id,
        if(
            customer_id IN (SELECT survivor_id FROM duplicate_email_crosswalk),
            customer_id,
            min(survivor_id)
        ) AS owner_id
    FROM duplicate_email_crosswalk
    GROUP BY customer_id
)
SELECT
    owner_id AS customer_id,
    count(*) AS member_ids,
    sum(contacts)::BIGINT AS interaction_count,
    sum(revenue)::DECIMAL(28, 2) AS total_revenue,
    sum(if(member_id <> owner_id, contacts, 0))::BIGINT AS recovered_interactions,
    sum(if(member_id <> owner_id, revenue, 0))::DECIMAL(28, 2) AS recovered_revenue,
    max(latest) AS last_interaction_at
FROM owners, LATERAL (
    SELECT count(*) AS contacts, max(interaction_date) AS latest
    FROM raw_interactions
    WHERE customer_id = member_id
), LATERAL (
    SELECT coalesce(sum(amount), 0) AS revenue
    FROM raw_transactions
    WHERE customer_id = member_id AND transaction_type = 'purchase' AND amount > 0
)
GROUP BY owner_id
