-- Trips per fare class for each cell and time period.
SELECT pickup_zone_lat, pickup_zone_lng, time_period,
    count(*) FILTER (fare_label = 0) AS low_trips,
    count(*) FILTER (fare_label = 1) AS mid_trips,
    count(*) FILTER (fare_label = 2) AS high_trips,
    median(fare_per_mile) AS median_fare_per_mile
FROM labelled_rows
GROUP BY ALL
