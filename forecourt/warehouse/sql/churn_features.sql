-- uses: customer_360, features_by_id
SELECT features.*
FROM customer_360 AS known
JOIN features_by_id AS features ON features.customer_id IS NOT DISTINCT FROM known.customer_id
