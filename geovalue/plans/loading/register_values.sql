-- Every value of the sales and postcode tables, as text.
SELECT 'property_sales' AS table_name, 1 AS present, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM property_sales)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'postcodes', 1, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM postcodes)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
