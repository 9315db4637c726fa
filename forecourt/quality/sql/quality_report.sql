-- uses: column_profile
SELECT table_name, max(row_count) AS row_count, sum(null_count)::BIGINT AS null_count
FROM column_profile
GROUP BY table_name
