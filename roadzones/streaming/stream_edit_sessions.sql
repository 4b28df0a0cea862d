-- Each user's runs of changes without a pause of more than 30 minutes (DuckDB).
WITH changes AS (
    SELECT * FROM osm_changes WHERE user_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY change_id) = 1
), paused AS (
    SELECT *, epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER in_time > 30 * 60 * 1000000 AS opens
    FROM changes WINDOW in_time AS (PARTITION BY user_id ORDER BY changed_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY changed_at) AS session_no FROM paused
)
SELECT user_id, min(changed_at) AS started_at, max(changed_at) AS ended_at, count(*) AS n_changes,
       count(*) FILTER (op = 'delete') AS n_deletes,
       count(*) FILTER (map_contains(tags, 'maxspeed')) AS n_speed_tags
FROM numbered
GROUP BY user_id, session_no
