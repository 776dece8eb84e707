-- Trips per time period and per trip type.
SELECT feature, category, count(*) AS trip_count
FROM silver UNPIVOT (category FOR feature IN (time_period, trip_type))
GROUP BY ALL
ORDER BY feature, category
