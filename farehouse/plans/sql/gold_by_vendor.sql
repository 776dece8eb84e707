-- Trips, distance, fares, riders, revenue and tips per vendor.
SELECT vendor_id,
    count(*) AS total_trips,
    avg(trip_distance) AS avg_distance,
    avg(total_amount) AS avg_fare,
    avg(passenger_count) AS avg_passengers,
    sum(total_amount) AS total_revenue,
    avg(tip_amount) AS avg_tip
FROM silver
GROUP BY ALL
