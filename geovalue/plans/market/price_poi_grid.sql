-- uses: dedup_geocoded_sales, poi_features
WITH things AS (
    SELECT floor(100 * latitude)::INTEGER AS cell_y, floor(100 * longitude)::INTEGER AS cell_x,
           price, NULL AS feature_id
    FROM dedup_geocoded_sales
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    UNION ALL
    SELECT floor(100 * geom.paths[1][1].y)::INTEGER, floor(100 * geom.paths[1][1].x)::INTEGER,
           NULL, feature_id
    FROM poi_features JOIN map_features USING (feature_id)
)
SELECT cell_y, cell_x, count(price) AS sale_count, median(price) AS median_price,
       count(feature_id) AS poi_total
FROM things
GROUP BY ALL
