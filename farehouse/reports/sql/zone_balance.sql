-- Drop-offs against pickups per cell and hour of day.
WITH leaving(zone_lat, zone_lng, hour_of_day, trips) AS (
    SELECT pickup_zone_lat, pickup_zone_lng, pickup_hour, count(*) FROM silver GROUP BY ALL
), arriving(zone_lat, zone_lng, hour_of_day, trips) AS (
    SELECT dropoff_zone_lat, dropoff_zone_lng, hour(dropoff_datetime)::INT, count(*)
    FROM silver
    GROUP BY ALL
)
SELECT zone_lat, zone_lng, hour_of_day,
    coalesce(leaving.trips, 0) AS pickups,
    coalesce(arriving.trips, 0) AS dropoffs,
    dropoffs - pickups AS net_inflow
FROM leaving FULL JOIN arriving USING (zone_lat, zone_lng, hour_of_day)
