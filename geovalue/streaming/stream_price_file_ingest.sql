-- uses: accepted_sales
SELECT * FROM accepted_sales WHERE regexp_full_match(file_name, 'pp-\d{4}-[12]\.csv')
