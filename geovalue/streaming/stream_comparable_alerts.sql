-- uses: postcodes_in_box
SELECT DISTINCT request_id, update_id, price, published_at
FROM valuation_requests
JOIN postcodes_in_box USING (request_id)
JOIN sale_updates USING (postcode, property_type)
WHERE record_status = 'A'
  AND abs(date_of_transfer - valuation_date) <= 182
  AND epoch_us(published_at) - epoch_us(requested_at) BETWEEN 0 AND epoch_us(INTERVAL 720 HOURS)
