-- Tagged, placed nodes as points (DuckDB).
WITH nodes AS (
    SELECT * FROM osm_nodes QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
), placed AS (
    SELECT *, 6378137 * radians(lon) AS x, 6378137 * asinh(tan(radians(lat))) AS y
    FROM nodes WHERE abs(lon) <= 180 AND abs(lat) <= 85
)
SELECT id AS osm_id,
       tags['name'] AS name, tags['highway'] AS highway, tags['amenity'] AS amenity,
       tags['leisure'] AS leisure, tags['building'] AS building,
       map_from_entries(list_filter(
           map_entries(tags), lambda t: t.key NOT IN ('name', 'highway', 'amenity', 'leisure', 'building')
       )) AS tags,
       x, y
FROM placed
WHERE cardinality(placed.tags) > 0
