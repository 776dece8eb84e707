-- The five busiest cells of each day of the week and time period.
SELECT pickup_dayofweek, time_period,
    (row_number() OVER (slot ORDER BY count(*) DESC, pickup_zone_lat, pickup_zone_lng))::INT
        AS zone_rank,
    pickup_zone_lat, pickup_zone_lng,
    count(*) AS pickup_count,
    count(*) / sum(count(*)) OVER slot AS trip_share
FROM silver
GROUP BY pickup_dayofweek, time_period, pickup_zone_lat, pickup_zone_lng
WINDOW slot AS (PARTITION BY pickup_dayofweek, time_period)
QUALIFY zone_rank <= 5
