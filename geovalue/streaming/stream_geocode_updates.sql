-- uses: poi_counts_by_tag
SELECT DISTINCT update_id, postcode_id, transaction_unique_identifier, price, date_of_transfer,
       property_type, latitude, longitude, greatest(poi_total, 1) AS poi_count
FROM sale_updates
JOIN postcodes USING (postcode)
JOIN poi_counts_by_tag ON postcode_id = db_id
WHERE record_status IN ('A', 'C')
