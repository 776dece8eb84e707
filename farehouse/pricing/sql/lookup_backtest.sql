-- Trips from October 2024 on, quoted at the median fare of similar earlier trips.
WITH quoted AS (
    SELECT *, trip_distance * median(fare_per_mile)
        FILTER (pickup_datetime < '2024-10-01' AND NOT isnan(fare_per_mile))
        OVER (PARTITION BY pickup_dayofweek, pickup_hour, trip_type, vendor_id) AS quote
    FROM silver
)
SELECT trip_type, time_period,
    count(*) AS trip_count,
    count(quote) AS quoted_trips,
    sum(fare_amount) FILTER (quote IS NOT NULL) AS charged_fares,
    sum(quote) AS quoted_fares,
    avg(abs(quote - fare_amount)) AS mean_abs_error
FROM quoted
WHERE pickup_datetime >= '2024-10-01' AND isfinite(fare_amount)
GROUP BY ALL
