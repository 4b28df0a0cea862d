-- The distinct geometries of each source element (DuckDB).
WITH shapes AS (
    SELECT kind, osm_id, fid, name, geom.rings AS rings
    FROM (SELECT *, 'MultiLineString' AS kind FROM map_lines UNION ALL SELECT *, 'MultiPolygon' FROM map_polygons)
    QUALIFY row_number() OVER (PARTITION BY kind, osm_id, geom.rings ORDER BY fid) = 1
)
SELECT kind, osm_id, min(fid) AS first_fid, first(name ORDER BY fid) AS name,
       count(*)::INTEGER AS n_shapes, list(rings ORDER BY fid) AS shapes
FROM shapes
GROUP BY kind, osm_id
