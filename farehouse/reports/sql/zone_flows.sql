-- The origin-destination table.
SELECT pickup_zone_lat, pickup_zone_lng, dropoff_zone_lat, dropoff_zone_lng,
    count(*) AS trip_count,
    avg(trip_distance) AS avg_distance,
    avg(trip_duration_minutes) AS avg_duration,
    sum(total_amount) AS total_revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_zone_lat, pickup_zone_lng) AS origin_share
FROM silver
GROUP BY pickup_zone_lat, pickup_zone_lng, dropoff_zone_lat, dropoff_zone_lng
