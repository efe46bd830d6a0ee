-- Every postcode line with its 17 fields, which are null if it has another number of them.
SELECT line_id, line_text,
       CASE WHEN len(string_split(line_text, ',')) = 17
            THEN [nullif(f, '\N') FOR f IN string_split(line_text, ',')] END AS fields
FROM postcode_file_lines
