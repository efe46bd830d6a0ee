-- Every price line with the reason to reject it, if any.
-- uses: price_fields
SELECT *, CASE
    WHEN fields IS NULL THEN 'format'
    WHEN (strlen(fields[1]) <= 255) IS NOT TRUE THEN 'transaction_unique_identifier'
    WHEN (regexp_full_match(fields[2], '[0-9]+')
          AND try_cast(fields[2] AS UINTEGER) IS NOT NULL) IS NOT TRUE THEN 'price'
    WHEN (regexp_full_match(fields[3], '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d)?')
          AND try_cast(fields[3][:10] AS DATE) >= DATE '0001-01-01') IS NOT TRUE
        THEN 'date_of_transfer'
    WHEN (length(rtrim(fields[4], ' ')) <= 8) IS NOT TRUE THEN 'postcode'
    WHEN (length(fields[5]) <= 1) IS NOT TRUE THEN 'property_type'
    WHEN (length(fields[6]) <= 1) IS NOT TRUE THEN 'new_build_flag'
    WHEN (length(fields[7]) <= 1) IS NOT TRUE THEN 'tenure_type'
    WHEN (strlen(fields[8]) <= 255) IS NOT TRUE THEN 'primary_addressable_object_name'
    WHEN (strlen(fields[9]) <= 255) IS NOT TRUE THEN 'secondary_addressable_object_name'
    WHEN (strlen(fields[10]) <= 255) IS NOT TRUE THEN 'street'
    WHEN (strlen(fields[11]) <= 255) IS NOT TRUE THEN 'locality'
    WHEN (strlen(fields[12]) <= 255) IS NOT TRUE THEN 'town_city'
    WHEN (strlen(fields[13]) <= 255) IS NOT TRUE THEN 'district'
    WHEN (strlen(fields[14]) <= 255) IS NOT TRUE THEN 'county'
    WHEN (length(fields[15]) <= 2) IS NOT TRUE THEN 'ppd_category_type'
    WHEN (length(fields[16]) <= 2) IS NOT TRUE THEN 'record_status'
END AS reason
FROM price_fields
