-- The columns of the register's three tables.
WITH sale_coordinates AS (
    SELECT price, date_of_transfer, postcode, property_type, new_build_flag, tenure_type, locality,
           town_city, district, county, country, latitude, longitude, property_sales.db_id
    FROM property_sales JOIN postcodes USING (postcode)
), described AS (
    SELECT 'property_sales' AS table_name, row_number() OVER () AS ordinal, *
    FROM (DESCRIBE SELECT * FROM property_sales)
    UNION ALL
    SELECT 'postcodes', row_number() OVER (), * FROM (DESCRIBE SELECT * FROM postcodes)
    UNION ALL
    SELECT 'sale_coordinates', row_number() OVER (), *
    FROM (DESCRIBE SELECT * FROM sale_coordinates)
)
SELECT table_name, column_name, ordinal::INTEGER AS ordinal,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        ELSE lower(column_type) END AS data_type
FROM described
