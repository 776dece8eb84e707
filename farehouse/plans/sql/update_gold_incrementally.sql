-- The zone table rebuilt in full from the corrected trips.
WITH rebuilt AS (
    SELECT pickup_zone_lat, pickup_zone_lng, count(*) AS pickup_count,
        avg(trip_distance) AS avg_distance, sum(total_amount) AS total_revenue
    FROM corrected_trips
    GROUP BY ALL
)
SELECT rebuilt.*, rebuilt.pickup_count - coalesce(earlier.pickup_count, 0) AS count_change
FROM rebuilt LEFT JOIN gold_by_zone AS earlier USING (pickup_zone_lat, pickup_zone_lng)
