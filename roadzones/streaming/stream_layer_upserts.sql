-- The features that remain after all edits (DuckDB).
WITH features AS (
    SELECT *, 'point' AS layer FROM map_points
    UNION ALL
    SELECT *, 'line' FROM map_lines
    UNION ALL
    SELECT *, 'polygon' FROM map_polygons
), edits AS (
    SELECT * FROM feature_edits
    WHERE fid IS NOT NULL AND edited_at IS NOT NULL AND (op = 'delete' OR (op = 'upsert' AND geom IS NOT NULL))
    QUALIFY row_number() OVER (PARTITION BY edit_id) = 1
)
SELECT fid, CASE geom.kind WHEN 'Point' THEN 'point' WHEN 'LineString' THEN 'line' ELSE 'polygon' END AS layer,
       osm_id, name, highway, amenity, leisure, building, tags['maxspeed'] AS maxspeed, geom.rings AS rings, edit_id
FROM (SELECT * FROM features UNION ALL BY NAME SELECT * FROM edits)
QUALIFY row_number() OVER (PARTITION BY fid ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
    AND op IS DISTINCT FROM 'delete'
