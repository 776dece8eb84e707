-- Trips and revenue with all subtotals.
SELECT grouping(vendor_id, payment_type, trip_type, time_period)::INT AS rolled_up,
    vendor_id, payment_type, trip_type, time_period,
    count(*) AS trip_count,
    sum(total_amount) AS total_revenue,
    avg(total_amount) AS avg_fare,
    sum(trip_distance) AS total_miles
FROM silver
GROUP BY CUBE (vendor_id, payment_type, trip_type, time_period)
HAVING count(*) > 0
