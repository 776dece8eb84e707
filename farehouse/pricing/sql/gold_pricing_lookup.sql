-- The median fare per mile of every lookup key, and its class.
WITH medians AS (
    SELECT pickup_dayofweek, pickup_hour, time_period, trip_type, vendor_id,
        count(*) AS trip_count,
        median(fare_per_mile) FILTER (NOT isnan(fare_per_mile)) AS recommended_fare_per_mile
    FROM silver
    GROUP BY ALL
), edges AS (
    SELECT list(round(upper_edge, 6) ORDER BY fare_label) AS edge FROM fare_bands
)
SELECT *,
    (round(recommended_fare_per_mile, 6) > (SELECT edge[1] FROM edges))::INT
    + (round(recommended_fare_per_mile, 6) > (SELECT edge[2] FROM edges))::INT AS fare_label
FROM medians
