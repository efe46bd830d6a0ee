-- uses: comparable_sales
SELECT request_id, count(price) AS n, count(DISTINCT postcode) AS postcode_count,
       min(price) AS min_price, quantile_cont(price, 0.25) AS lower_quartile,
       median(price) AS median_price, quantile_cont(price, 0.75) AS upper_quartile,
       max(price) AS max_price, avg(price) AS mean_price
FROM valuation_requests LEFT JOIN comparable_sales USING (request_id)
GROUP BY request_id
