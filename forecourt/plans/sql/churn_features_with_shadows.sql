-- uses: shadow_profiles, features_by_id
SELECT features.*, is_shadow
FROM shadow_profiles AS known
JOIN features_by_id AS features ON features.customer_id IS NOT DISTINCT FROM known.customer_id
