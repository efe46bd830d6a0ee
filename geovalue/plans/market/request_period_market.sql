SELECT request_id, count(price) AS sale_count,
       count(*) FILTER (date_of_transfer < valuation_date) AS earlier_count,
       avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM valuation_requests r
LEFT JOIN property_sales s ON s.property_type = r.property_type
 AND date_of_transfer BETWEEN valuation_date - 182 AND valuation_date + 182
GROUP BY request_id
