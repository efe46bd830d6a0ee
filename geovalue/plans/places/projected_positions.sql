-- Every valid position that occurs in the tables, in EPSG:3035 metres.
-- uses: feature_vertices
WITH positions AS (
    SELECT latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude FROM postcodes
    UNION SELECT latitude, longitude FROM valuation_requests
    UNION SELECT latitude, longitude FROM street_nodes
    UNION SELECT latitude, longitude FROM feature_vertices
), projection AS (
    -- Eccentricity, q at the pole, authalic latitude of the centre, authalic radius and scale.
    SELECT 0.08181919104281579e0 AS e, 1.9955310874809387e0 AS qp, 0.9053975168158784e0 AS b0,
           6371007.1808835175e0 AS rq, 1.0004253945280137e0 AS d
), sphere AS (
    SELECT *, sin(radians(latitude)) AS s, radians(longitude - 10) AS turn,
           (1 - e * e) * (s / (1 - e * e * s * s) - ln((1 - e * s) / (1 + e * s)) / (2 * e)) AS q,
           asin(greatest(-1, least(1, q / qp))) AS b,
           rq * sqrt(2 / (1 + sin(b0) * sin(b) + cos(b0) * cos(b) * cos(turn))) AS r
    FROM positions, projection
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT latitude, longitude,
       4321000 + r * d * cos(b) * sin(turn) AS x,
       3210000 + r / d * (cos(b0) * sin(b) - sin(b0) * cos(b) * cos(turn)) AS y
FROM sphere
