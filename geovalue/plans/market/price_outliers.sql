SELECT db_id, price, median(price) OVER market AS median_price, count(*) OVER market AS group_size,
       CASE WHEN price < median_price / 10 THEN 'low'
            WHEN price > median_price * 10 THEN 'high' END AS direction
FROM property_sales
WINDOW market AS (PARTITION BY county, district, property_type, year(date_of_transfer))
QUALIFY direction IS NOT NULL
