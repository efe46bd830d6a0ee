-- uses: winning_messages, postcodes_in_box
WITH changes AS (
    SELECT db_id, NULL AS update_id, postcode, property_type, date_of_transfer
    FROM property_sales SEMI JOIN winning_messages USING (transaction_unique_identifier)
    UNION ALL
    SELECT NULL, update_id, postcode, property_type, date_of_transfer
    FROM winning_messages WHERE record_status != 'D'
)
SELECT request_id, count(DISTINCT db_id) AS outgoing_count,
       count(DISTINCT update_id) AS incoming_count
FROM valuation_requests
JOIN postcodes_in_box USING (request_id)
JOIN changes USING (postcode, property_type)
WHERE abs(date_of_transfer - valuation_date) <= 182
GROUP BY request_id
