-- uses: geocoded_sales
SELECT min(db_id) AS db_id, min(postcode_id) AS postcode_id, * EXCLUDE (db_id, postcode_id),
       count(*) AS merged_rows
FROM geocoded_sales
GROUP BY ALL
