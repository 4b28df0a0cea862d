-- The nodes and ways that remain after the change feed (DuckDB).
WITH states AS (
    SELECT 'node' AS element_type, id, version, lon, lat, tags FROM osm_nodes
    UNION ALL BY NAME
    SELECT 'way' AS element_type, id, version, refs, tags FROM osm_ways
    UNION ALL BY NAME
    SELECT * FROM osm_changes WHERE element_type IN ('node', 'way') AND op IN ('create', 'modify', 'delete')
)
SELECT element_type, id, version,
       CASE WHEN element_type = 'node' THEN lon END AS lon,
       CASE WHEN element_type = 'node' THEN lat END AS lat,
       CASE WHEN element_type = 'way' THEN refs END AS refs,
       coalesce(tags, MAP {}) AS tags, change_id
FROM states
QUALIFY row_number() OVER (PARTITION BY element_type, id ORDER BY version DESC, change_id NULLS FIRST) = 1
    AND op IS DISTINCT FROM 'delete'
