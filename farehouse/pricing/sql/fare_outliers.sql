-- Trips above 20 and above 100 dollars per mile.
SELECT cut_off, outlier_count, 100 * outlier_count / nullif(trips, 0) AS outlier_percent
FROM (
    SELECT count(*) AS trips, unnest([20, 100]) AS cut_off,
        unnest([count(*) FILTER (fare_per_mile > 20), count(*) FILTER (fare_per_mile > 100)])
            AS outlier_count
    FROM model_rows
)
