-- uses: geocoded_table_refresh
SELECT request_id, min(db_id) AS db_id, min(postcode_id) AS postcode_id,
       * EXCLUDE (request_id, db_id, postcode_id)
FROM geocoded_table_refresh
GROUP BY ALL
