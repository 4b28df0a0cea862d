-- Refs and members whose target is absent or unplaced (DuckDB).
WITH nodes AS (
    SELECT * FROM osm_nodes QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
), ways AS (
    SELECT * FROM osm_ways QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
), relations AS (
    SELECT * FROM osm_relations QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
), targets AS (
    SELECT 'node' AS target_type, id AS target_id, (abs(lon) <= 180 AND abs(lat) <= 85) IS TRUE AS usable FROM nodes
    UNION ALL
    SELECT 'way', id, true FROM ways
    UNION ALL
    SELECT 'relation', id, true FROM relations
), entries AS (
    SELECT 'way' AS parent_type, id AS parent_id, generate_subscripts(refs, 1) AS entry_no,
           'node' AS target_type, unnest(refs) AS target_id
    FROM ways
    UNION ALL
    SELECT 'relation', id, generate_subscripts(members, 1), unnest(members)['type'], unnest(members)['ref']
    FROM relations
)
SELECT parent_type, parent_id, entry_no::INTEGER AS entry_no, target_type, target_id,
       CASE WHEN usable IS NULL THEN 'absent' ELSE 'unplaced' END AS problem
FROM entries LEFT JOIN targets USING (target_type, target_id)
WHERE usable IS NOT TRUE
