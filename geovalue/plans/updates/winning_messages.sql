-- The latest usable message of each identifier.
-- uses: usable_messages
SELECT * FROM usable_messages
QUALIFY row_number() OVER (PARTITION BY transaction_unique_identifier
                           ORDER BY published_at DESC, update_id DESC) = 1
