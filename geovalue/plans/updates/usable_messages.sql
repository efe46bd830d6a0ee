SELECT * FROM sale_updates
WHERE record_status = 'D' AND transaction_unique_identifier IS NOT NULL
UNION
SELECT * FROM sale_updates WHERE record_status IN ('A', 'C') AND COLUMNS(*) IS NOT NULL
