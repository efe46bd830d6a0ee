-- A merge gives the rows of the stream, and numbers the inserted ones.
-- uses: stream_sale_upsert
SELECT coalesce(db_id, (SELECT coalesce(max(db_id), 0) FROM property_sales)
                       + row_number() OVER (PARTITION BY db_id ORDER BY update_id)) AS db_id,
       * EXCLUDE (db_id)
FROM stream_sale_upsert
