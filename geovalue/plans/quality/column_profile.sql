-- uses: register_columns, register_values
SELECT table_name, column_name, count(present) AS row_count,
       count(present) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count,
       count(*) FILTER (value != trim(value, ' ')) AS padded_count,
       count(*) FILTER (data_type != 'string' AND try_cast(value AS DOUBLE) = 0) AS zero_count,
       count(DISTINCT value) AS distinct_count,
       (max(length(value)) FILTER (data_type = 'string'))::INTEGER AS max_length
FROM register_columns LEFT JOIN register_values USING (table_name, column_name)
WHERE table_name IN ('property_sales', 'postcodes')
GROUP BY table_name, column_name
