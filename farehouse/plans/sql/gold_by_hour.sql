-- Demand and revenue per hour slot. The query's sketched median is this one below 10,000 trips.
SELECT pickup_year, pickup_month, pickup_dayofweek, pickup_hour,
    count(*) AS total_trips,
    avg(trip_distance) AS avg_distance,
    avg(total_amount) AS avg_fare,
    sum(total_amount) AS total_revenue,
    avg(passenger_count) AS avg_passengers,
    quantile_disc(trip_duration_minutes, 0.5) AS median_duration
FROM silver
GROUP BY ALL
