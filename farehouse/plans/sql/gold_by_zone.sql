-- Pickups, mean distance and revenue per cell.
SELECT pickup_zone_lat, pickup_zone_lng,
    count(*) AS pickup_count, avg(trip_distance) AS avg_distance, sum(total_amount) AS total_revenue
FROM silver
GROUP BY ALL
ORDER BY pickup_count DESC
