-- The typed values of the good price lines.
-- uses: checked_price_lines
SELECT line_id, file_name,
       fields[1] AS transaction_unique_identifier, try_cast(fields[2] AS BIGINT) AS price,
       try_cast(fields[3][:10] AS DATE) AS date_of_transfer, rtrim(fields[4], ' ') AS postcode,
       fields[5] AS property_type, fields[6] AS new_build_flag, fields[7] AS tenure_type,
       fields[8] AS primary_addressable_object_name, fields[9] AS secondary_addressable_object_name,
       fields[10] AS street, fields[11] AS locality, fields[12] AS town_city,
       fields[13] AS district, fields[14] AS county, fields[15] AS ppd_category_type,
       fields[16] AS record_status
FROM checked_price_lines
WHERE reason IS NULL
