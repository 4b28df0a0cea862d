-- Serial ids within each layer (DuckDB).
WITH features AS (
    SELECT *, 'point' AS layer FROM map_points
    UNION ALL
    SELECT *, 'line' FROM map_lines
    UNION ALL
    SELECT *, 'polygon' FROM map_polygons
)
SELECT fid, layer, osm_id, row_number() OVER (PARTITION BY layer ORDER BY osm_id, fid) AS id
FROM features
