-- Weighted F1 is the mean, over the scored trips, of the F1 of each trip's true class.
WITH scored AS (
    SELECT *, count(*) OVER class AS actual,
        count(*) FILTER (fare_label = prediction) OVER class AS hits,
        coalesce((histogram(prediction) OVER (PARTITION BY model_version))[fare_label], 0) AS said
    FROM scored_trips
    WHERE fare_label IS NOT NULL AND prediction IS NOT NULL
    WINDOW class AS (PARTITION BY model_version, fare_label)
)
SELECT model_version, model_alias,
    count(prediction) AS scored_rows,
    (SELECT count(*) FROM silver) - count(prediction) AS skipped_rows,
    avg((fare_label = prediction)::INT) AS accuracy,
    avg(2 * hits / (actual + said)) AS f1
FROM pricing_models LEFT JOIN scored USING (model_version, model_alias)
GROUP BY model_version, model_alias
