-- Each account's nodes, the roads on them, and the age of its edits (DuckDB).
WITH nodes AS (
    SELECT * FROM osm_nodes QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
), ways AS (
    SELECT * FROM osm_ways QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
), roads AS (
    SELECT user_id, count(DISTINCT way) AS n_roads
    FROM (
        SELECT id AS way, unnest(refs) AS node FROM ways
        WHERE tags['highway'] IN ('residential', 'primary', 'secondary', 'tertiary')
    ) JOIN nodes ON nodes.id = node
    GROUP BY user_id
)
SELECT nodes.user_id, count(*) AS n_nodes, count(*) FILTER (cardinality(tags) > 0) AS n_tagged,
       coalesce(max(n_roads), 0) AS n_roads,
       min(changed_at) AS oldest_change,
       list(changed_at ORDER BY changed_at NULLS LAST)[(count(changed_at) + 1) // 2] AS median_change,
       max(changed_at) AS newest_change
FROM nodes LEFT JOIN roads ON nodes.user_id IS NOT DISTINCT FROM roads.user_id
GROUP BY nodes.user_id
