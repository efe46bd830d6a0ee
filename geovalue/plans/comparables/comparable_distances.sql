-- How far each comparable is from its request, in days and metres.
-- uses: comparable_sales, projected_positions
SELECT request_id, db_id, postcode_id, price,
       (date_of_transfer - valuation_date)::INTEGER AS days,
       sqrt((sale.x - home.x) ^ 2 + (sale.y - home.y) ^ 2) AS distance_m
FROM comparable_sales c
JOIN valuation_requests r USING (request_id)
JOIN projected_positions home ON home.latitude = r.latitude AND home.longitude = r.longitude
JOIN projected_positions sale ON sale.latitude = c.latitude AND sale.longitude = c.longitude
