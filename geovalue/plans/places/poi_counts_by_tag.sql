-- uses: postcode_pois, poi_features
SELECT db_id AS postcode_id, count(feature_id) AS poi_total,
       count(*) FILTER ('amenity' IN poi_keys) AS amenity_count,
       count(*) FILTER ('buildings' IN poi_keys) AS buildings_count,
       count(*) FILTER ('historic' IN poi_keys) AS historic_count,
       count(*) FILTER ('leisure' IN poi_keys) AS leisure_count,
       count(*) FILTER ('shop' IN poi_keys) AS shop_count,
       count(*) FILTER ('tourism' IN poi_keys) AS tourism_count
FROM postcodes
LEFT JOIN postcode_pois ON postcode_pois.postcode_id = db_id
LEFT JOIN poi_features USING (feature_id)
GROUP BY db_id
