-- True against predicted classes for each trip type, with the pairs that never occur.
WITH seen AS (
    SELECT trip_type, fare_label, prediction, count(*) AS trips
    FROM scored_trips
    WHERE model_alias = 'Production' AND fare_label IS NOT NULL AND prediction IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT DISTINCT trip_type,
        unnest([0, 0, 0, 1, 1, 1, 2, 2, 2]) AS fare_label,
        unnest([0, 1, 2, 0, 1, 2, 0, 1, 2]) AS prediction
    FROM seen
)
SELECT pairs.*, coalesce(trips, 0) AS trip_count,
    trip_count / sum(trips) OVER (PARTITION BY trip_type, fare_label) AS share_of_label,
    trip_count / sum(trips) OVER (PARTITION BY trip_type, prediction) AS share_of_prediction
FROM pairs LEFT JOIN seen USING (trip_type, fare_label, prediction)
