-- uses: postcode_repair, price_outliers
WITH repaired AS (
    SELECT s.* REPLACE (coalesce(repaired_postcode, s.postcode) AS postcode),
           row_number() OVER (PARTITION BY transaction_unique_identifier
                              ORDER BY record_status = 'C' DESC, db_id DESC) AS preference
    FROM property_sales s LEFT JOIN postcode_repair USING (db_id)
), listed AS (
    SELECT postcode, db_id AS postcode_id, country, latitude, longitude
    FROM postcodes
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)
    QUALIFY row_number() OVER (PARTITION BY postcode ORDER BY db_id DESC) = 1
)
SELECT db_id, price, postcode, postcode_id, country, latitude, longitude,
       CASE WHEN transaction_unique_identifier != '' AND preference > 1 THEN 'superseded'
            WHEN postcode_id IS NULL THEN 'unlocated'
            WHEN db_id IN (SELECT db_id FROM price_outliers) THEN 'outlier'
            ELSE 'kept' END AS outcome
FROM repaired LEFT JOIN listed USING (postcode)
