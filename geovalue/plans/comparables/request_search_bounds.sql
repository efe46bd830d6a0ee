-- uses: located_requests
SELECT request_id, l.latitude IS NOT NULL AS has_box,
       l.latitude + 0.05 AS north, l.latitude - 0.05 AS south,
       l.longitude + 0.05 AS east, l.longitude - 0.05 AS west,
       north + 1 / 111 AS padded_north, south - 1 / 111 AS padded_south,
       east + 1 / 111 AS padded_east, west - 1 / 111 AS padded_west,
       r.valuation_date - 182 AS start_date, r.valuation_date + 182 AS end_date
FROM valuation_requests r LEFT JOIN located_requests l USING (request_id)
