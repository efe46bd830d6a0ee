-- uses: comparable_distances
SELECT request_id,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY distance_m, abs(days), db_id, postcode_id)::INTEGER
           AS nearness_rank,
       db_id, postcode_id, price, days, distance_m
FROM comparable_distances
QUALIFY nearness_rank <= 10
