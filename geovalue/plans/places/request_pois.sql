-- An edge is clipped to the box one axis at a time, and meets it if anything is left.
-- uses: poi_edges, request_search_bounds
WITH extents AS (
    SELECT feature_id, min(a.lon) AS min_lon, max(a.lon) AS max_lon,
           min(a.lat) AS min_lat, max(a.lat) AS max_lat
    FROM poi_edges GROUP BY feature_id
), clipped AS (
    SELECT request_id, feature_id, kind,
           nullif(b.lon - a.lon, 0) AS dx, nullif(b.lat - a.lat, 0) AS dy,
           (west - a.lon) / dx AS at_west, (east - a.lon) / dx AS at_east,
           (south - a.lat) / dy AS at_south, (north - a.lat) / dy AS at_north,
           (dx IS NOT NULL OR a.lon BETWEEN west AND east)
           AND (dy IS NOT NULL OR a.lat BETWEEN south AND north)
           AND greatest(0, least(at_west, at_east), least(at_south, at_north))
               <= least(1, greatest(at_west, at_east), greatest(at_south, at_north)) AS meets,
           kind = 'polygon' AND (a.lat > north) != (b.lat > north)
           AND east < a.lon + at_north * (b.lon - a.lon) AS crossed
    FROM request_search_bounds
    JOIN extents ON min_lon <= east AND max_lon >= west AND min_lat <= north AND max_lat >= south
    JOIN poi_edges USING (feature_id)
)
SELECT request_id, feature_id, kind, count(*)::INTEGER AS vertex_count
FROM clipped
GROUP BY ALL
HAVING bool_or(meets) OR count(*) FILTER (crossed) % 2 = 1
