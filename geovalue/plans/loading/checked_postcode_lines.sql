-- Every postcode line with the reason to reject it, if any.
-- uses: postcode_fields
SELECT *, CASE
    WHEN fields IS NULL THEN 'format'
    WHEN (length(rtrim(fields[1], ' ')) <= 8) IS NOT TRUE THEN 'postcode'
    WHEN (fields[2] IN ('live', 'terminated')) IS NOT TRUE THEN 'status'
    WHEN (fields[3] IN ('small', 'large')) IS NOT TRUE THEN 'usertype'
    WHEN fields[4] IS NOT NULL AND NOT (regexp_full_match(fields[4], '[0-9]+')
         AND try_cast(fields[4] AS UINTEGER) IS NOT NULL) THEN 'easting'
    WHEN fields[5] IS NOT NULL AND NOT (regexp_full_match(fields[5], '[0-9]+')
         AND try_cast(fields[5] AS UINTEGER) IS NOT NULL) THEN 'northing'
    WHEN (regexp_full_match(fields[6], '-?[0-9]+')
          AND try_cast(fields[6] AS INTEGER) IS NOT NULL) IS NOT TRUE
        THEN 'positional_quality_indicator'
    WHEN (fields[7] IN ('England', 'Wales', 'Scotland', 'Northern Ireland', 'Channel Islands',
                        'Isle of Man')) IS NOT TRUE THEN 'country'
    WHEN (regexp_full_match(fields[8], '-?[0-9]+(\.[0-9]+)?')
          AND abs(try_cast(fields[8] AS DECIMAL(18, 8))) < 1000) IS NOT TRUE THEN 'latitude'
    WHEN (regexp_full_match(fields[9], '-?[0-9]+(\.[0-9]+)?')
          AND abs(try_cast(fields[9] AS DECIMAL(18, 8))) < 100) IS NOT TRUE THEN 'longitude'
    WHEN (strlen(fields[10]) <= 255) IS NOT TRUE THEN 'postcode_no_space'
    WHEN (length(fields[11]) <= 7) IS NOT TRUE THEN 'postcode_fixed_width_seven'
    WHEN (length(fields[12]) <= 8) IS NOT TRUE THEN 'postcode_fixed_width_eight'
    WHEN (length(fields[13]) <= 2) IS NOT TRUE THEN 'postcode_area'
    WHEN (length(fields[14]) <= 4) IS NOT TRUE THEN 'postcode_district'
    WHEN (length(fields[15]) <= 6) IS NOT TRUE THEN 'postcode_sector'
    WHEN (length(fields[16]) <= 4) IS NOT TRUE THEN 'outcode'
    WHEN (length(fields[17]) <= 3) IS NOT TRUE THEN 'incode'
END AS reason
FROM postcode_fields
