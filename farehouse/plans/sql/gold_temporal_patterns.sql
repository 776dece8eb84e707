-- Demand and revenue per month, day of week and time period.
SELECT pickup_month, pickup_dayofweek, time_period,
    count(*) AS trip_count, avg(total_amount) AS avg_fare, sum(total_amount) AS revenue
FROM silver
GROUP BY ALL
ORDER BY pickup_month, pickup_dayofweek, time_period
