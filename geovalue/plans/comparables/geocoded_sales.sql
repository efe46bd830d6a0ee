SELECT s.db_id, p.db_id AS postcode_id, price, date_of_transfer, postcode, property_type,
       new_build_flag, tenure_type, locality, town_city, district, county,
       country, latitude, longitude
FROM property_sales s JOIN postcodes p USING (postcode)
