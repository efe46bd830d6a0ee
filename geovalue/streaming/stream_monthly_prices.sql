SELECT county, district, date_trunc('month', date_of_transfer)::DATE AS sale_month,
       count(*) AS sale_count, avg(price) AS mean_price,
       count(*) FILTER (make_timestamp(epoch_us(published_at))::DATE - date_of_transfer > 182)
           AS late_count,
       max(published_at) AS last_published
FROM (SELECT DISTINCT * FROM sale_updates)
WHERE record_status = 'A' AND price IS NOT NULL AND date_of_transfer IS NOT NULL
GROUP BY county, district, sale_month
