-- Tagged ways that are no areas, as lines through their placed nodes (DuckDB).
WITH nodes AS (
    SELECT * FROM osm_nodes QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
), ways AS (
    SELECT * FROM osm_ways QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
), placed AS (
    SELECT *, 6378137 * radians(lon) AS x, 6378137 * asinh(tan(radians(lat))) AS y
    FROM nodes WHERE abs(lon) <= 180 AND abs(lat) <= 85
), taken AS (
    SELECT * FROM ways
    WHERE cardinality(tags) > 0 AND (
        len(refs) >= 4 AND refs[1] = refs[-1] AND tags['area'] IS DISTINCT FROM 'no'
        AND (tags['area'] = 'yes'
             OR list_has_any(map_keys(tags), ['building', 'amenity', 'leisure', 'landuse', 'natural']))
    ) IS NOT TRUE
), steps AS (
    SELECT named.id, place, {'x': x, 'y': y} AS vertex,
           lag({'x': x, 'y': y}) OVER (PARTITION BY named.id ORDER BY place) AS previous
    FROM (SELECT id, unnest(refs) AS node, generate_subscripts(refs, 1) AS place FROM taken) named
    JOIN placed ON placed.id = named.node
), drawn AS (
    SELECT id, count(*) AS n_placed, list(vertex ORDER BY place) FILTER (vertex IS DISTINCT FROM previous) AS vertices
    FROM steps GROUP BY id
)
SELECT id AS osm_id,
       tags['name'] AS name, tags['highway'] AS highway, tags['amenity'] AS amenity,
       tags['leisure'] AS leisure, tags['building'] AS building,
       map_from_entries(list_filter(
           map_entries(tags), lambda t: t.key NOT IN ('name', 'highway', 'amenity', 'leisure', 'building')
       )) AS tags,
       (len(refs) - n_placed)::INTEGER AS n_skipped, vertices
FROM taken JOIN drawn USING (id)
WHERE len(vertices) >= 2
