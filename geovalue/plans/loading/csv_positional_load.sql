-- uses: price_fields, postcode_fields
SELECT 'price' AS source, line_id, fields FROM price_fields WHERE fields IS NOT NULL
UNION ALL
SELECT 'postcode', line_id, fields FROM postcode_fields WHERE fields IS NOT NULL
