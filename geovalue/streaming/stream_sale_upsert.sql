-- uses: winning_messages
SELECT *, NULL::BIGINT AS update_id
FROM property_sales ANTI JOIN winning_messages USING (transaction_unique_identifier)
UNION ALL
SELECT (SELECT min(db_id) FROM property_sales s
        WHERE s.transaction_unique_identifier = m.transaction_unique_identifier),
       * EXCLUDE (update_id, published_at), update_id
FROM winning_messages m
WHERE record_status != 'D'
