SELECT min(db_id) AS kept_db_id, count(*) AS row_count,
       count(DISTINCT transaction_unique_identifier) AS identifier_count,
       count(DISTINCT (primary_addressable_object_name, secondary_addressable_object_name, street))
           AS address_count,
       CASE WHEN identifier_count = 1 THEN 'same_transaction'
            WHEN address_count = 1 THEN 'same_address'
            ELSE 'different_homes' END AS cause
FROM property_sales
GROUP BY price, date_of_transfer, postcode, property_type, new_build_flag, tenure_type, locality,
         town_city, district, county
HAVING row_count > 1
