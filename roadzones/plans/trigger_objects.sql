-- Each feature once for every trigger rule that it matches (DuckDB).
WITH features AS (
    SELECT *, 'point' AS layer FROM map_points
    UNION ALL
    SELECT *, 'line' FROM map_lines
    UNION ALL
    SELECT *, 'polygon' FROM map_polygons
)
SELECT fid, 'facility' AS rule, layer, osm_id, 'social_facilities' AS trigger_type, 50 AS radius_m FROM features
WHERE layer != 'line' AND (
    leisure = 'playground'
    OR amenity IN ('school', 'kindergarten', 'childcare', 'nursing_home', 'hospital')
    OR (amenity = 'social_facility' AND tags['social_facility:for'] = 'senior')
)
UNION ALL
SELECT fid, 'zebra', layer, osm_id, 'social_facilities', 50 FROM features
WHERE layer != 'polygon' AND highway = 'crossing' AND 'zebra' IN (tags['crossing'], tags['crossing_ref'])
UNION ALL
SELECT fid, 'dwelling', layer, osm_id, 'noise_protection', 15 FROM features
WHERE layer != 'line' AND building IN ('residential', 'apartments', 'house', 'terrace')
