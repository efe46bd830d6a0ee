-- uses: geocoded_sales, poi_counts_by_tag
SELECT db_id, postcode_id, price, latitude, longitude, greatest(poi_total, 1) AS poi_count
FROM geocoded_sales JOIN poi_counts_by_tag USING (postcode_id)
