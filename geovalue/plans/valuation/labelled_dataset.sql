-- uses: comparable_sales, request_poi_counts
SELECT request_id, db_id, postcode_id,
       c.latitude - r.latitude AS d_lat, c.longitude - r.longitude AS d_lon,
       greatest(boxed_count, 1) AS poi_count,
       (date_of_transfer - valuation_date)::INTEGER AS days, 1 AS one, price
FROM comparable_sales c
JOIN request_poi_counts USING (request_id, latitude, longitude)
JOIN valuation_requests r USING (request_id)
