-- uses: request_search_bounds
WITH inside AS (
    SELECT request_id, street_nodes.*
    FROM request_search_bounds
    JOIN street_nodes ON latitude BETWEEN south AND north AND longitude BETWEEN west AND east
)
SELECT a.request_id, segment_id, highway,
       a.latitude AS from_latitude, a.longitude AS from_longitude,
       b.latitude AS to_latitude, b.longitude AS to_longitude
FROM street_segments
JOIN inside a ON a.node_id = from_node
JOIN inside b ON b.node_id = to_node AND b.request_id = a.request_id
