-- How often each road's speed limit was changed and changed back (DuckDB).
WITH edits AS (
    SELECT * FROM feature_edits
    WHERE fid IS NOT NULL AND edited_at IS NOT NULL AND (op = 'delete' OR (op = 'upsert' AND geom IS NOT NULL))
    QUALIFY row_number() OVER (PARTITION BY edit_id) = 1
), changes AS (
    SELECT fid, edited_at, row_number() OVER in_order AS place,
           tags['maxspeed'] AS maxspeed, lag(tags['maxspeed']) OVER in_order AS previous
    FROM (SELECT * FROM map_lines UNION ALL BY NAME SELECT * FROM edits WHERE op = 'upsert')
    WHERE geom.kind = 'LineString' AND highway IN ('residential', 'primary', 'secondary', 'tertiary')
    WINDOW in_order AS (PARTITION BY fid ORDER BY edited_at NULLS FIRST, edit_id)
    QUALIFY place > 1 AND maxspeed IS DISTINCT FROM previous
), judged AS (
    SELECT *, row_number() OVER in_order > 1 AND maxspeed IS NOT DISTINCT FROM lag(previous) OVER in_order AS reverts
    FROM changes WINDOW in_order AS (PARTITION BY fid ORDER BY place)
)
SELECT fid, count(*) AS n_changes, count(*) FILTER (reverts) AS n_reverts,
       first(previous ORDER BY place) AS first_maxspeed, last(maxspeed ORDER BY place) AS last_maxspeed,
       max(edited_at) AS last_changed_at
FROM judged
GROUP BY fid
