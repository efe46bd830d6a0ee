-- uses: comparable_sales, request_poi_counts
SELECT request_id, count(*) AS n,
       sum(boxed_count)::BIGINT AS boxed_total, sum(full_count)::BIGINT AS full_total,
       count(*) FILTER (boxed_count < full_count) AS undercounted,
       max(full_count - boxed_count) AS worst_gap
FROM comparable_sales JOIN request_poi_counts USING (request_id, latitude, longitude)
GROUP BY request_id
