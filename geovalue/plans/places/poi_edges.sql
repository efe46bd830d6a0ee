-- The straight pieces of every POI, from vertex a to vertex b, in degrees and in metres.
-- uses: poi_features, feature_vertices, projected_positions
WITH vertices AS (
    SELECT feature_id, kind, path_index, vertex_index,
           {'lat': latitude, 'lon': longitude, 'x': x, 'y': y} AS a
    FROM feature_vertices JOIN projected_positions USING (latitude, longitude)
    WHERE feature_id IN (SELECT feature_id FROM poi_features)
)
SELECT feature_id, kind, a,
       CASE kind WHEN 'point' THEN a
                 WHEN 'line' THEN coalesce(lead(a) OVER path, a)
                 ELSE coalesce(lead(a) OVER path, first_value(a) OVER path) END AS b
FROM vertices
WINDOW path AS (PARTITION BY feature_id, path_index ORDER BY vertex_index)
