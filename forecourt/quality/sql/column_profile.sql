-- uses: raw_cells
WITH declared AS (
    SELECT table_name[5:] AS table_name, column_name
    FROM information_schema.columns
    WHERE regexp_full_match(table_name, 'raw_(customers|interactions|transactions|campaigns)')
)
SELECT
    table_name,
    column_name,
    count(is_missing) AS row_count,
    count(*) FILTER (is_missing) AS null_count,
    count(DISTINCT words) + count(DISTINCT number) + count(DISTINCT moment) AS distinct_count,
    min(words) AS min_text,
    max(words) AS max_text,
    min(number) AS min_number,
    max(number) AS max_number,
    min(moment) AS min_time,
    max(moment) AS max_time
FROM declared
LEFT JOIN raw_cells USING (table_name, column_name)
GROUP BY ALL
