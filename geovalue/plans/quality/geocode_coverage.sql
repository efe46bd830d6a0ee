WITH outcomes AS (
    SELECT s.db_id, county, year(date_of_transfer)::INTEGER AS sale_year, CASE
        WHEN postcode = '' THEN 'empty'
        WHEN count(p.db_id) = 0 THEN 'unknown'
        WHEN count(DISTINCT (latitude, longitude)) > 1 THEN 'ambiguous'
        WHEN bool_or(latitude = 0 AND longitude = 0 OR abs(latitude) > 90) THEN 'unlocated'
        ELSE 'located'
    END AS outcome
    FROM property_sales s LEFT JOIN postcodes p USING (postcode)
    GROUP BY s.db_id, county, sale_year, postcode
)
SELECT county, sale_year, count(*) AS sale_count,
       count(*) FILTER (outcome = 'empty') AS empty_count,
       count(*) FILTER (outcome = 'unknown') AS unknown_count,
       count(*) FILTER (outcome = 'ambiguous') AS ambiguous_count,
       count(*) FILTER (outcome = 'unlocated') AS unlocated_count,
       count(*) FILTER (outcome = 'located') AS located_count
FROM outcomes
GROUP BY county, sale_year
