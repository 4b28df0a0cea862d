-- The features that each valid area selects (DuckDB).
WITH features AS (
    SELECT *, 'point' AS layer FROM map_points
    UNION ALL
    SELECT *, 'line' FROM map_lines
    UNION ALL
    SELECT *, 'polygon' FROM map_polygons
), boxes AS (
    SELECT fid, layer, osm_id, count(*)::INTEGER AS n_vertices,
           min(v.x) AS xmin, min(v.y) AS ymin, max(v.x) AS xmax, max(v.y) AS ymax
    FROM (SELECT fid, layer, osm_id, unnest(flatten(geom.rings)) AS v FROM features)
    GROUP BY ALL
)
SELECT area_id, fid, layer, osm_id, n_vertices
FROM analysis_areas JOIN boxes
  ON xmax >= 6378137 * radians(min_lon) AND ymax >= 6378137 * asinh(tan(radians(min_lat)))
 AND xmin <= 6378137 * radians(max_lon) AND ymin <= 6378137 * asinh(tan(radians(max_lat)))
WHERE min_lon BETWEEN -180 AND max_lon AND max_lon <= 180 AND min_lat BETWEEN -85 AND max_lat AND max_lat <= 85
  AND isfinite(min_lon + min_lat + max_lon + max_lat)
