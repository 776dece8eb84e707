-- The reporting columns of every valid trip.
SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
    trip_duration_minutes, fare_amount, extra, mta_tax, tip_amount, tolls_amount, total_amount,
    payment_type, rate_code_id, pickup_latitude, pickup_longitude, dropoff_latitude,
    dropoff_longitude, pickup_year, pickup_month, pickup_dayofweek, pickup_hour, time_period,
    trip_type, fare_per_mile, fare_per_minute
FROM silver
