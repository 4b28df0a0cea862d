-- Each element at its highest version, and how often it was delivered (DuckDB).
WITH delivered AS (
    SELECT 'node' AS element_type, id, version, changed_at, user_id, tags, 0 AS n_children FROM osm_nodes
    UNION ALL
    SELECT 'way', id, version, changed_at, user_id, tags, len(refs) FROM osm_ways
    UNION ALL
    SELECT 'relation', id, version, changed_at, user_id, tags, len(members) FROM osm_relations
)
SELECT element_type, id, version, changed_at, user_id,
       coalesce(cardinality(tags), 0)::INTEGER AS n_tags,
       coalesce(n_children, 0)::INTEGER AS n_children,
       count(*) OVER element AS n_rows,
       count(DISTINCT version) OVER element AS n_versions
FROM delivered
WINDOW element AS (PARTITION BY element_type, id)
QUALIFY row_number() OVER (PARTITION BY element_type, id ORDER BY version DESC) = 1
