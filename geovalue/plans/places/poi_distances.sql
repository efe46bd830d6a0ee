-- The distance from each postcode or request position to the POIs that matter to it: all within
-- 2 km, and the nearest.
-- uses: poi_edges, projected_positions
WITH extents AS (
    SELECT feature_id, min(a) AS vertex, min(a.x) AS west, max(a.x) AS east,
           min(a.y) AS south, max(a.y) AS north
    FROM poi_edges GROUP BY feature_id
), sites AS (
    SELECT latitude, longitude, x, y,
           1 + greatest(2000, min(sqrt((x - vertex.x) ^ 2 + (y - vertex.y) ^ 2))) AS reach
    FROM projected_positions
    JOIN (SELECT latitude, longitude FROM valuation_requests
          UNION SELECT latitude, longitude FROM postcodes) USING (latitude, longitude), extents
    GROUP BY ALL
), measured AS (
    SELECT latitude, longitude, feature_id, kind, b.x - a.x AS dx, b.y - a.y AS dy,
           CASE WHEN dx = 0 AND dy = 0 THEN 0 ELSE
               greatest(0, least(1, ((x - a.x) * dx + (y - a.y) * dy) / (dx * dx + dy * dy)))
           END AS t,
           sqrt((x - a.x - t * dx) ^ 2 + (y - a.y - t * dy) ^ 2) AS gap,
           kind = 'polygon' AND (a.y > y) != (b.y > y) AND x < a.x + (y - a.y) * dx / dy AS crossed
    FROM sites
    JOIN extents ON x + reach >= west AND x - reach <= east
                AND y + reach >= south AND y - reach <= north
    JOIN poi_edges USING (feature_id)
)
SELECT latitude, longitude, feature_id, kind,
       CASE WHEN count(*) FILTER (crossed) % 2 = 1 THEN 0 ELSE min(gap) END AS distance_m
FROM measured
GROUP BY latitude, longitude, feature_id, kind
