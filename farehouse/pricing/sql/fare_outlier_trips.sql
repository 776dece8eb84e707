-- The trips above 20 dollars per mile.
SELECT trip_id, vendor_id, rate_code_id, fare_amount, trip_distance, fare_per_mile,
    60 * trip_distance / trip_duration_minutes AS speed_mph,
    CASE WHEN (pickup_latitude, pickup_longitude) <> (0, 0)
        AND (dropoff_latitude, dropoff_longitude) <> (0, 0)
    THEN 3958.8 * 2 * asin(sqrt(least(1,
        sin(radians(dropoff_latitude - pickup_latitude) / 2) ** 2
        + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
        * sin(radians(dropoff_longitude - pickup_longitude) / 2) ** 2
    ))) END AS straight_miles
FROM model_rows
WHERE fare_per_mile > 20
