-- Each road's speed limits with their validity periods (DuckDB).
WITH edits AS (
    SELECT * FROM feature_edits
    WHERE fid IS NOT NULL AND edited_at IS NOT NULL AND (op = 'delete' OR (op = 'upsert' AND geom IS NOT NULL))
    QUALIFY row_number() OVER (PARTITION BY edit_id) = 1
), states AS (
    SELECT fid, edited_at, tags['maxspeed'] AS maxspeed,
           (op = 'upsert' AND geom.kind = 'LineString'
            AND highway IN ('residential', 'primary', 'secondary', 'tertiary')) IS TRUE AS live
    FROM (SELECT *, 'upsert' AS op FROM map_lines UNION ALL BY NAME SELECT * FROM edits)
    QUALIFY row_number() OVER (PARTITION BY fid, edited_at ORDER BY edit_id DESC) = 1
), starts AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY fid ORDER BY edited_at NULLS FIRST)
    QUALIFY live IS DISTINCT FROM lag(live) OVER in_time OR maxspeed IS DISTINCT FROM lag(maxspeed) OVER in_time
), periods AS (
    SELECT *, lead(edited_at) OVER (PARTITION BY fid ORDER BY edited_at NULLS FIRST) AS valid_to FROM starts
)
SELECT fid, (row_number() OVER (PARTITION BY fid ORDER BY edited_at NULLS FIRST))::INTEGER AS period_no,
       maxspeed, edited_at AS valid_from, valid_to
FROM periods
WHERE live
