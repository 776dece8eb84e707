-- Each trip's fare among all trips and among those of its type.
SELECT trip_id, trip_type, fare_per_mile,
    cume_dist() OVER (ORDER BY fare_per_mile) AS overall_share,
    cume_dist() OVER (PARTITION BY trip_type ORDER BY fare_per_mile) AS type_share
FROM model_rows
