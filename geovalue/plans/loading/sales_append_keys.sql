-- uses: keyed_sales
SELECT *, false AS is_new FROM property_sales
UNION ALL
SELECT db_id + (SELECT coalesce(max(db_id), 0) FROM property_sales),
       * EXCLUDE (db_id, line_id, file_name), true
FROM keyed_sales
