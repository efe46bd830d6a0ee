SELECT * FROM property_sales ORDER BY db_id LIMIT 5
