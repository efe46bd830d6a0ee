-- The vertices of the sound features, in degrees.
-- uses: sound_features
WITH paths AS (
    SELECT feature_id, geom.kind, unnest(geom.paths) AS path,
           unnest(range(len(geom.paths)))::INTEGER AS path_index
    FROM sound_features
)
SELECT feature_id, path_index, unnest(range(len(path)))::INTEGER AS vertex_index, kind,
       unnest(path).y AS latitude, unnest(path).x AS longitude
FROM paths
