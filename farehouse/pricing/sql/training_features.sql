-- The class and the seven features of every model row.
SELECT trip_id, fare_per_mile, fare_label, [
    dense_rank() OVER (ORDER BY time_period) - 1,
    dense_rank() OVER (ORDER BY trip_type) - 1,
    dense_rank() OVER (ORDER BY vendor_id) - 1,
    dense_rank() OVER (ORDER BY payment_type) - 1,
    pickup_hour, pickup_dayofweek, passenger_count
]::INT[] AS features
FROM labelled_rows
