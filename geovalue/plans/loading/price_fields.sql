-- Every price line with its 16 fields, which are null if the line is not well formed.
SELECT line_id, file_name, line_text,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){16}') THEN [
           nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '\N')
           FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
       ] END AS fields
FROM price_file_lines
