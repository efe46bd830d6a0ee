-- uses: request_search_bounds
SELECT request_id, db_id AS postcode_id, postcode, status, latitude, longitude
FROM request_search_bounds JOIN postcodes
  ON latitude::DOUBLE BETWEEN padded_south AND padded_north
 AND longitude::DOUBLE BETWEEN padded_west AND padded_east
