-- The zoom-15 tiles that each day's edits touch (DuckDB).
WITH features AS (
    SELECT *, 'point' AS layer FROM map_points
    UNION ALL
    SELECT *, 'line' FROM map_lines
    UNION ALL
    SELECT *, 'polygon' FROM map_polygons
), edits AS (
    SELECT * FROM feature_edits
    WHERE fid IS NOT NULL AND edited_at IS NOT NULL AND (op = 'delete' OR (op = 'upsert' AND geom IS NOT NULL))
    QUALIFY row_number() OVER (PARTITION BY edit_id) = 1
), vertices AS (
    SELECT edit_id, 'own' AS box, unnest(flatten(geom.rings)) AS v FROM edits WHERE op = 'upsert'
    UNION ALL
    SELECT edit_id, 'stored', unnest(flatten(features.geom.rings)) FROM edits JOIN features USING (fid)
), ranges AS (
    SELECT edit_id, generate_series(min(x), max(x)) AS xs, generate_series(min(y), max(y)) AS ys
    FROM (
        SELECT edit_id, box,
               floor((1 + v.x / (pi() * 6378137)) * 16384)::INTEGER AS x,
               floor((1 - v.y / (pi() * 6378137)) * 16384)::INTEGER AS y
        FROM vertices
    )
    GROUP BY edit_id, box
), touched AS (
    SELECT DISTINCT edit_id, tile_x, unnest(ys)::INTEGER AS tile_y
    FROM (SELECT edit_id, unnest(xs)::INTEGER AS tile_x, ys FROM ranges)
)
SELECT make_timestamp(epoch_us(edited_at))::DATE AS edit_day, tile_x, tile_y,
       count(*) AS n_edits, count(DISTINCT fid) AS n_features, max(edited_at) AS last_edited_at
FROM touched JOIN edits USING (edit_id)
GROUP BY ALL
