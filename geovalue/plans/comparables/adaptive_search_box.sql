-- uses: dedup_geocoded_sales, located_requests
WITH offsets AS (
    SELECT request_id, greatest(abs(s.latitude - r.latitude), abs(s.longitude - r.longitude)) AS gap
    FROM located_requests r JOIN dedup_geocoded_sales s USING (property_type)
    WHERE abs(date_of_transfer - valuation_date) <= 182
), counts AS (
    SELECT request_id, side, count(*) FILTER (gap <= side / 2 + 1 / 111) AS found
    FROM valuation_requests LEFT JOIN offsets USING (request_id),
         unnest([0.1, 0.2, 0.4, 0.8]::DOUBLE[]) sides(side)
    GROUP BY ALL
)
SELECT request_id, coalesce(min(side) FILTER (found >= 50), 0.8) AS box_side,
       coalesce(min(found) FILTER (found >= 50), max(found)) AS n,
       min(found) AS base_n, max(found) >= 50 AS enough
FROM counts
GROUP BY request_id
