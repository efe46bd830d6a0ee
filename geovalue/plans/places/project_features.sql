-- uses: feature_vertices, projected_positions
SELECT feature_id, path_index, vertex_index, kind, x, y
FROM feature_vertices JOIN projected_positions USING (latitude, longitude)
