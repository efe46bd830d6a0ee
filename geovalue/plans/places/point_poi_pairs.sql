-- uses: postcode_pois
SELECT db_id AS postcode_id, feature_id, distance_m
FROM postcodes LEFT JOIN postcode_pois ON postcode_pois.postcode_id = db_id AND kind = 'point'
