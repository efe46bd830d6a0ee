-- The requests that have a valid position.
SELECT * FROM valuation_requests
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
