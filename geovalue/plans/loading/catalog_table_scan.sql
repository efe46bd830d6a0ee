-- uses: register_columns, register_values
SELECT table_name, column_name, ordinal, data_type,
       count(present) AS row_count, count(value) AS filled_count
FROM register_columns LEFT JOIN register_values USING (table_name, column_name)
GROUP BY ALL
