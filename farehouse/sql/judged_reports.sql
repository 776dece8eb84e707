-- Every row of the history and of the feed, with its origin and the quality rules that it breaks.
WITH timed AS (
    SELECT *,
        floor(epoch_us(dropoff_datetime) / 1e6) - floor(epoch_us(pickup_datetime) / 1e6) AS seconds
    FROM (
        SELECT 'history' AS origin, * FROM trips
        UNION ALL BY NAME
        SELECT 'feed' AS origin, * FROM trip_feed
    )
)
SELECT *,
    [rule.name FOR rule IN [
        {name: 'distance', met: trip_distance > 0},
        {name: 'passengers', met: passenger_count BETWEEN 1 AND 8},
        {name: 'total', met: total_amount >= 0},
        {name: 'coordinates', met: abs(pickup_latitude) <= 90 AND abs(pickup_longitude) <= 180
            AND abs(dropoff_latitude) <= 90 AND abs(dropoff_longitude) <= 180},
        {name: 'duration', met: seconds > 0}
    ] IF rule.met IS NOT TRUE] AS failed_rules
FROM timed
