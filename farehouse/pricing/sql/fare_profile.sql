-- Extremes and quantiles of the fare per mile.
SELECT count(*) AS row_count,
    min(fare_per_mile) AS min_fare,
    quantile_cont(fare_per_mile, 0.25) AS p25,
    quantile_cont(fare_per_mile, 0.5) AS p50,
    quantile_cont(fare_per_mile, 0.75) AS p75,
    quantile_cont(fare_per_mile, 0.99) AS p99,
    max(fare_per_mile) AS max_fare
FROM model_rows
