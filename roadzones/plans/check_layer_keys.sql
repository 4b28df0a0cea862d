-- Source ids with more than one row in a layer (DuckDB).
WITH features AS (
    SELECT *, 'point' AS layer FROM map_points
    UNION ALL
    SELECT *, 'line' FROM map_lines
    UNION ALL
    SELECT *, 'polygon' FROM map_polygons
)
SELECT layer, osm_id, count(*) AS n_rows, count(DISTINCT geom.rings) AS n_shapes, min(fid) AS first_fid,
       CASE WHEN n_shapes = 1 THEN 'copy' WHEN n_shapes = n_rows THEN 'split' ELSE 'mixed' END AS verdict
FROM features
GROUP BY layer, osm_id
HAVING count(*) > 1
