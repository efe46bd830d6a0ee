-- A new layout changes no row.
SELECT * FROM postcodes
