-- uses: poi_distances
SELECT db_id AS postcode_id, feature_id, distance_m
FROM postcodes LEFT JOIN poi_distances USING (latitude, longitude)
QUALIFY row_number() OVER (PARTITION BY db_id ORDER BY distance_m, feature_id) = 1
