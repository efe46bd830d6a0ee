WITH monthly AS (
    SELECT county, district, property_type,
           date_trunc('month', date_of_transfer)::DATE AS sale_month,
           count(*) AS sale_count, median(price) AS median_price, sum(price) AS total
    FROM property_sales GROUP BY ALL
), compared AS (
    SELECT this.* EXCLUDE (total), past, date_diff('month', past.sale_month, this.sale_month) AS age
    FROM monthly this JOIN monthly past USING (county, district, property_type)
    WHERE age BETWEEN 0 AND 12
)
SELECT * EXCLUDE (past, age),
       sum(past.total) FILTER (age < 12) / sum(past.sale_count) FILTER (age < 12)
           AS trailing_mean_price,
       max(median_price / nullif(past.median_price, 0)) FILTER (age = 12) AS year_ratio
FROM compared
GROUP BY ALL
