-- uses: churn_feature_snapshots
WITH cells AS (
    SELECT *
    FROM (
        SELECT
            as_of = TIMESTAMP '2023-12-01' AS is_old,
            COLUMNS(* EXCLUDE (as_of, customer_id, went_inactive))::DOUBLE
        FROM churn_feature_snapshots
        WHERE as_of IN (TIMESTAMP '2023-12-01', TIMESTAMP '2024-06-01')
        -- A row of neither snapshot, so that every feature is listed even without data.
        UNION ALL BY NAME
        SELECT NULL::BOOLEAN AS is_old
    )
    UNPIVOT INCLUDE NULLS (reading FOR feature IN (COLUMNS(* EXCLUDE (is_old))))
), cuts AS (
    SELECT DISTINCT feature, readings[(k * len(readings) + 9) // 10] AS cut
    FROM (
        SELECT feature, list(reading ORDER BY reading) AS readings
        FROM cells
        WHERE is_old AND reading IS NOT NULL
        GROUP BY feature
    ), range(1, 10) AS tenths (k)
), binned AS (
    SELECT
        *,
        CASE WHEN reading IS NOT NULL THEN (
            SELECT count(*) FROM cuts WHERE cuts.feature = cells.feature AND cut < reading
        ) END AS bin
    FROM cells
), counts AS (
    SELECT feature, bin, count(*) FILTER (is_old) AS earlier, count(*) FILTER (NOT is_old) AS later
    FROM binned
    GROUP BY ALL
), shares AS (
    SELECT
        feature,
        bin,
        earlier / nullif(sum(earlier) OVER (PARTITION BY feature), 0) AS old_share,
        later / nullif(sum(later) OVER (PARTITION BY feature), 0) AS new_share,
        old_share + new_share IS NOT NULL AS is_defined,
        greatest(old_share, 0.0001) AS a,
        greatest(new_share, 0.0001) AS b
    FROM counts
)
SELECT
    feature,
    sum((b - a) * ln(b / a)) FILTER (is_defined) AS stability_index,
    sum(if(bin IS NULL, old_share, 0)) FILTER (is_defined) AS old_null_share,
    sum(if(bin IS NULL, new_share, 0)) FILTER (is_defined) AS new_null_share
FROM shares
GROUP BY feature
