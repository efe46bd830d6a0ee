-- uses: projected_positions
SELECT db_id AS postcode_id, postcode, x, y
FROM postcodes LEFT JOIN projected_positions USING (latitude, longitude)
