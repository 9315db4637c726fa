-- uses: customer_360, placeholders
SELECT *, false AS is_shadow FROM customer_360
UNION ALL BY NAME
SELECT customer_id, first_seen AS created_at, false AS is_duplicate_email, true AS is_shadow
FROM placeholders
