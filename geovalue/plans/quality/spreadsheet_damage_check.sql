-- uses: price_fields
SELECT file_name, count(*) AS line_count, count(*) >= 1048576 AS fills_sheet,
       count(*) FILTER (regexp_full_match(fields[2], '\d+(\.\d+)?E\+\d+')) AS exponent_prices,
       count(*) FILTER (regexp_matches(fields[3], '^\d\d/\d\d/\d{4}')) AS slashed_dates,
       count(*) FILTER (regexp_full_match(
           fields[8], '\d\d-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)')) AS date_like_names
FROM price_fields
GROUP BY file_name
