-- uses: geocoded_sales, postcodes_in_box
SELECT request_id, s.*
FROM valuation_requests r
JOIN postcodes_in_box b USING (request_id)
JOIN geocoded_sales s ON s.postcode_id = b.postcode_id AND s.property_type = r.property_type
WHERE abs(date_of_transfer - valuation_date) <= 182
