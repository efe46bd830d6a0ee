-- The POIs within 1 km of each postcode listing.
-- uses: poi_distances
SELECT db_id AS postcode_id, feature_id, kind, distance_m
FROM postcodes JOIN poi_distances USING (latitude, longitude)
WHERE distance_m <= 1000
