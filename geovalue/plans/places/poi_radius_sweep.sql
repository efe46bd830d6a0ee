-- uses: poi_distances
SELECT db_id AS postcode_id, radius_m, count(*) FILTER (distance_m <= radius_m) AS poi_total
FROM postcodes LEFT JOIN poi_distances USING (latitude, longitude),
     unnest([250, 500, 1000, 2000]) radii(radius_m)
GROUP BY db_id, radius_m
