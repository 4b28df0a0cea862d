-- The faults in each way's shape, comparing every edge with every other (DuckDB).
WITH nodes AS (
    SELECT * FROM osm_nodes QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
), ways AS (
    SELECT * FROM osm_ways QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
), described AS (
    SELECT *, coalesce(len(refs), 0)::INTEGER AS n_refs, coalesce(list_unique(refs), 0) AS n_distinct FROM ways
), corners AS (
    SELECT named.id, n_refs, place, lon, lat
    FROM (
        SELECT id, n_refs, unnest(refs) AS node, generate_subscripts(refs, 1) AS place FROM described
        WHERE len(refs) >= 4 AND refs[1] = refs[-1] AND tags['area'] IS DISTINCT FROM 'no'
        AND (tags['area'] = 'yes'
             OR list_has_any(map_keys(tags), ['building', 'amenity', 'leisure', 'landuse', 'natural']))
    ) named
    JOIN nodes ON nodes.id = named.node AND abs(lon) <= 180 AND abs(lat) <= 85
    QUALIFY count(*) OVER (PARTITION BY named.id) = n_refs
), edges AS (
    SELECT id, n_refs, lon AS x1, lat AS y1, lead(lon) OVER along AS x2, lead(lat) OVER along AS y2
    FROM corners WINDOW along AS (PARTITION BY id ORDER BY place)
)
SELECT id AS way_id, 'too_short' AS problem, n_refs FROM described WHERE n_distinct < 2
UNION
SELECT id, 'repeated_node', n_refs FROM described
WHERE list_contains(list_transform(refs, lambda node, i: node = refs[i + 1]), true)
UNION
SELECT id, 'open_building', n_refs FROM described
WHERE map_contains(tags, 'building') AND n_distinct >= 2 AND refs[1] != refs[-1]
UNION
SELECT id, 'flat_ring', n_refs FROM described WHERE refs[1] = refs[-1] AND n_distinct = 2
UNION
SELECT id, 'self_crossing', a.n_refs FROM edges a JOIN edges b USING (id)
WHERE sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
    * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) < 0
  AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
    * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) < 0
