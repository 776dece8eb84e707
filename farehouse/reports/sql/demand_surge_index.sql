-- Each cell's hour against the same hour of the four weeks before.
WITH hours AS (
    SELECT pickup_zone_lat, pickup_zone_lng, date_trunc('hour', pickup_datetime) AS hour_start,
        count(*) AS pickups
    FROM silver
    GROUP BY ALL
), echoes AS (
    SELECT pickup_zone_lat, pickup_zone_lng, pickups AS earlier,
        hour_start + to_days(unnest([7, 14, 21, 28])) AS hour_start
    FROM hours
)
SELECT pickup_zone_lat, pickup_zone_lng, hour_start, pickups,
    coalesce(sum(earlier), 0) / 4 AS usual_pickups,
    pickups / nullif(usual_pickups, 0) AS surge_index
FROM hours LEFT JOIN echoes USING (pickup_zone_lat, pickup_zone_lng, hour_start)
GROUP BY pickup_zone_lat, pickup_zone_lng, hour_start, pickups
