-- The valid rows of the history and of the feed, with the derived columns and their grid cells.
-- Numbers are rounded as printed, so they pass through text.
WITH valid AS (
    SELECT *,
        [CASE WHEN abs(x) < 1e15 THEN round(x::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE ELSE x END
         FOR x IN [
            fare_amount / trip_distance, fare_amount / (seconds / 60),
            pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude
        ]] AS rounded
    FROM judged_reports
    WHERE len(failed_rules) = 0
)
SELECT * EXCLUDE (seconds, failed_rules, rounded),
    seconds / 60 AS trip_duration_minutes,
    year(pickup_datetime)::INT AS pickup_year,
    month(pickup_datetime)::INT AS pickup_month,
    dayofweek(pickup_datetime)::INT + 1 AS pickup_dayofweek,
    hour(pickup_datetime)::INT AS pickup_hour,
    rounded[1] AS fare_per_mile,
    rounded[2] AS fare_per_minute,
    CASE WHEN trip_distance > 15 THEN 'Very_Long' WHEN trip_distance > 5 THEN 'Long'
        WHEN trip_distance >= 1 THEN 'Medium' ELSE 'Local' END AS trip_type,
    CASE WHEN pickup_hour < 6 THEN 'Night' WHEN pickup_hour < 10 THEN 'Morning_Rush'
        WHEN pickup_hour BETWEEN 17 AND 20 THEN 'Evening_Rush' ELSE 'Off_Peak' END AS time_period,
    rounded[3] AS pickup_zone_lat,
    rounded[4] AS pickup_zone_lng,
    rounded[5] AS dropoff_zone_lat,
    rounded[6] AS dropoff_zone_lng
FROM valid
