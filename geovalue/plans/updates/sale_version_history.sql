-- uses: usable_messages
WITH versions AS (
    SELECT 'register' AS source, db_id AS source_id, * EXCLUDE (db_id), NULL AS valid_from
    FROM property_sales
    UNION ALL
    SELECT 'message', update_id, * EXCLUDE (update_id, published_at), published_at
    FROM usable_messages WHERE record_status != 'D'
)
SELECT v.*, m.published_at AS valid_to,
       CASE m.record_status = 'D' WHEN true THEN 'deleted' WHEN false THEN 'replaced' END
           AS end_reason
FROM versions v
LEFT JOIN usable_messages m
    ON m.transaction_unique_identifier = v.transaction_unique_identifier
    AND (source = 'register' OR (m.published_at, m.update_id) > (valid_from, source_id))
QUALIFY row_number() OVER (PARTITION BY source, source_id ORDER BY m.published_at, m.update_id) = 1
