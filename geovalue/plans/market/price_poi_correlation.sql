-- uses: sales_with_poi_count
SELECT county, district, property_type, year(date_of_transfer)::INTEGER AS sale_year,
       count(*) AS sale_count, avg(price) AS mean_price, avg(poi_count) AS mean_poi_count,
       CASE WHEN count(DISTINCT price) > 1 AND count(DISTINCT poi_count) > 1
            THEN corr(price, poi_count) END AS correlation
FROM sales_with_poi_count JOIN property_sales USING (db_id, price)
GROUP BY ALL
