-- Every cell of the four raw inputs, in the column that suits its type. NaN is null.
WITH texts AS (
    SELECT 'customers' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'interactions', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_interactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'transactions', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'campaigns', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_campaigns)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    column_name IN ('amount', 'duration_seconds') AS is_number,
    regexp_matches(column_name, '_(date|at)$') AS is_time,
    CASE WHEN is_number THEN nullif(cell::DOUBLE, 'nan'::DOUBLE) END AS number,
    CASE WHEN is_time THEN cell::TIMESTAMP END AS moment,
    CASE WHEN NOT is_number AND NOT is_time THEN cell END AS words,
    number IS NULL AND moment IS NULL AND words IS NULL AS is_missing
FROM texts
