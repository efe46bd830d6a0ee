-- The typed values of the good postcode lines.
-- uses: checked_postcode_lines
SELECT line_id, rtrim(fields[1], ' ') AS postcode, fields[2] AS status, fields[3] AS usertype,
       try_cast(fields[4] AS BIGINT) AS easting, try_cast(fields[5] AS BIGINT) AS northing,
       try_cast(fields[6] AS INTEGER) AS positional_quality_indicator, fields[7] AS country,
       try_cast(fields[8] AS DECIMAL(11, 8)) AS latitude,
       try_cast(fields[9] AS DECIMAL(10, 8)) AS longitude,
       fields[10] AS postcode_no_space, fields[11] AS postcode_fixed_width_seven,
       fields[12] AS postcode_fixed_width_eight, fields[13] AS postcode_area,
       fields[14] AS postcode_district, fields[15] AS postcode_sector, fields[16] AS outcode,
       fields[17] AS incode
FROM checked_postcode_lines
WHERE reason IS NULL
