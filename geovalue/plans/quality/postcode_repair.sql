WITH spellings AS (
    SELECT postcode, listed,
           translate(replace(postcode, ' ', ''),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
    FROM (SELECT postcode, true AS listed FROM postcodes
          UNION SELECT postcode, false FROM property_sales ANTI JOIN postcodes USING (postcode))
)
SELECT db_id, s.postcode, count(candidate.postcode) AS candidate_count,
       CASE WHEN candidate_count = 1 THEN min(candidate.postcode) END AS repaired_postcode
FROM property_sales s
JOIN spellings own ON own.postcode = s.postcode AND NOT own.listed
LEFT JOIN spellings candidate ON candidate.plain = nullif(own.plain, '') AND candidate.listed
GROUP BY db_id, s.postcode
