WITH contacts AS (
    SELECT *, interaction_date > lag(interaction_date) OVER history + INTERVAL 30 MINUTE AS opens
    FROM raw_interactions
    WHERE customer_id IS NOT NULL AND interaction_date IS NOT NULL
    WINDOW history AS (PARTITION BY customer_id ORDER BY interaction_date)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER history AS session_number
    FROM contacts
    WINDOW history AS (PARTITION BY customer_id ORDER BY interaction_date)
)
SELECT
    customer_id,
    min(interaction_date) AS session_start,
    max(interaction_date) AS session_end,
    count(*) AS interactions,
    count(DISTINCT channel) AS channels,
    bool_or(outcome = 'interested') IS TRUE AS any_interested
FROM numbered
GROUP BY customer_id, session_number
