-- uses: project_postcodes
WITH spreads AS (
    SELECT postcode, max(sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2)) AS spread
    FROM project_postcodes a JOIN project_postcodes b USING (postcode)
    GROUP BY postcode
), sold AS (
    SELECT postcode, count(*) AS sales FROM property_sales GROUP BY postcode
)
SELECT postcode, count(*) AS listing_count, count(DISTINCT (latitude, longitude)) AS position_count,
       count(DISTINCT country) AS country_count, coalesce(max(spread), 0) AS spread_m,
       coalesce(max(sales), 0) AS sale_count, sale_count * (listing_count - 1) AS extra_rows
FROM postcodes JOIN spreads USING (postcode) LEFT JOIN sold USING (postcode)
GROUP BY postcode
HAVING listing_count > 1
