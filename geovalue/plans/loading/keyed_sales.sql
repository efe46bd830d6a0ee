-- The good lines of the expected price files, numbered in load order.
-- uses: accepted_sales
SELECT row_number() OVER (ORDER BY file_name[4:7] DESC, file_name, line_id) AS db_id, *
FROM accepted_sales
WHERE regexp_full_match(file_name, 'pp-\d{4}-[12]\.csv')
  AND file_name[4:7] BETWEEN '1995' AND '2020'
