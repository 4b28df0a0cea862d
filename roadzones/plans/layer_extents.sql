-- The size and bounding box of each layer (DuckDB).
WITH features AS (
    SELECT *, 'point' AS layer FROM map_points
    UNION ALL
    SELECT *, 'line' FROM map_lines
    UNION ALL
    SELECT *, 'polygon' FROM map_polygons
), counted AS (
    SELECT layer, fid, geom FROM features
    UNION ALL
    SELECT 'all', fid, geom FROM features
    UNION ALL
    SELECT 'roads', fid, geom FROM map_lines
    WHERE regexp_full_match(highway, '(motorway|trunk|primary|secondary)(_link)?')
), hulls AS (
    SELECT layer, count(DISTINCT fid) AS n_features, count(v) AS n_vertices,
           min(v.x) AS xmin, min(v.y) AS ymin, max(v.x) AS xmax, max(v.y) AS ymax
    FROM (SELECT unnest(['point', 'line', 'polygon', 'roads', 'all']) AS layer)
    LEFT JOIN (SELECT layer, fid, unnest(flatten(geom.rings)) AS v FROM counted) USING (layer)
    GROUP BY layer
)
SELECT *,
       degrees(xmin / 6378137) AS min_lon, degrees(2 * atan(exp(ymin / 6378137))) - 90 AS min_lat,
       degrees(xmax / 6378137) AS max_lon, degrees(2 * atan(exp(ymax / 6378137))) - 90 AS max_lat
FROM hulls
