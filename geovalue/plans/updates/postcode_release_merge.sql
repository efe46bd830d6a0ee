-- uses: accepted_postcodes
WITH stored AS (
    SELECT * EXCLUDE (db_id) FROM postcodes
    QUALIFY db_id = max(db_id) OVER (PARTITION BY postcode)
), released AS (
    SELECT * EXCLUDE (line_id) FROM accepted_postcodes
    QUALIFY line_id = max(line_id) OVER (PARTITION BY postcode)
)
SELECT *, 'absent' AS change_kind FROM stored ANTI JOIN released USING (postcode)
UNION ALL
SELECT r.*, CASE WHEN s.status IS NULL THEN 'added'
                 WHEN r.latitude != s.latitude OR r.longitude != s.longitude THEN 'moved'
                 WHEN r IS DISTINCT FROM s THEN 'changed'
                 ELSE 'same' END
FROM released r LEFT JOIN stored s ON s.postcode = r.postcode
