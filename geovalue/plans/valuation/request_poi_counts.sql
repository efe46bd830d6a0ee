-- The POIs within 1 km of each request and of its comparables: all, and those that meet its box.
-- uses: comparable_sales, located_requests, poi_distances, request_pois
WITH sites AS (
    SELECT request_id, latitude, longitude FROM located_requests
    UNION SELECT request_id, latitude, longitude FROM comparable_sales
), in_range AS (
    SELECT * FROM poi_distances WHERE distance_m <= 1000
)
SELECT request_id, latitude, longitude,
       count(vertex_count) AS boxed_count, count(distance_m) AS full_count
FROM sites
LEFT JOIN in_range USING (latitude, longitude)
LEFT JOIN request_pois USING (request_id, feature_id)
GROUP BY ALL
