-- What the extract of each zoom-13 tile holds (DuckDB).
WITH nodes AS (
    SELECT * FROM osm_nodes QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
), ways AS (
    SELECT * FROM osm_ways QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
), homes AS (
    SELECT id AS node,
           least(floor((lon + 180) / 360 * 8192), 8191)::INTEGER AS tile_x,
           floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * 8192)::INTEGER AS tile_y
    FROM nodes WHERE abs(lon) <= 180 AND abs(lat) <= 85
), named AS (
    SELECT DISTINCT * FROM (SELECT id AS way, unnest(refs) AS node FROM ways) JOIN homes USING (node)
), held AS (
    SELECT here.tile_x, here.tile_y, way, there.node,
           here.tile_x != there.tile_x OR here.tile_y != there.tile_y AS borrowed
    FROM (SELECT DISTINCT way, tile_x, tile_y FROM named) here JOIN named there USING (way)
)
SELECT tile_x, tile_y, n_own_nodes,
       count(DISTINCT way) AS n_ways,
       count(DISTINCT node) FILTER (borrowed) AS n_borrowed_nodes,
       count(DISTINCT way) FILTER (borrowed) AS n_shared_ways
FROM (SELECT tile_x, tile_y, count(*) AS n_own_nodes FROM homes GROUP BY ALL) LEFT JOIN held USING (tile_x, tile_y)
GROUP BY ALL
