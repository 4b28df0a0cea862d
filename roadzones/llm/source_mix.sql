-- The standard mix, by sorting: sources fill up in the order of their limit per weight, and documents by their draw.
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size,
           left(md5('0:' || doc_id), 15) AS draw
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized
    GROUP BY source
), levels AS (
    SELECT (1.5::DOUBLE * sum(source_size) OVER () - 2 * coalesce(sum(source_size) OVER fuller, 0))
           / (sum(weight) OVER () - coalesce(sum(weight) OVER fuller, 0)) AS per_weight
    FROM sources
    WINDOW fuller AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), targets AS (
    SELECT source, source_size, least(2 * source_size, weight * per_weight) AS target,
           round(target)::BIGINT // greatest(source_size, 1) AS passes,
           round(target)::BIGINT % greatest(source_size, 1) AS rest
    FROM sources, (SELECT max(per_weight) AS per_weight FROM levels)
), drawn AS (
    SELECT *, sum(size) OVER (PARTITION BY source ORDER BY draw) - size / 2 AS middle
    FROM sized
)
SELECT doc_id, size, source_size, target, size * (passes + (middle <= rest)::INT) AS taken
FROM drawn JOIN targets ON drawn.source IS NOT DISTINCT FROM targets.source
