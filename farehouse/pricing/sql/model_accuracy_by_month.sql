-- Weighted F1 is the mean, over the scored trips, of the F1 of each trip's true class.
WITH months AS (
    SELECT date_trunc('month', pickup_datetime)::DATE AS month_start,
        fare_label + 0 * prediction AS truth, prediction + 0 * fare_label AS answer
    FROM score_trips
), scored AS (
    SELECT *, count(truth) OVER class AS actual,
        count(*) FILTER (truth = answer) OVER class AS hits,
        coalesce((histogram(answer) OVER (PARTITION BY month_start))[truth], 0) AS said
    FROM months
    WINDOW class AS (PARTITION BY month_start, truth)
)
SELECT month_start,
    count(*) AS trip_count,
    count(truth) AS scored_rows,
    avg((truth = answer)::INT) AS accuracy,
    avg(2 * hits / nullif(actual + said, 0)) AS f1,
    max(actual) / nullif(count(truth), 0) AS majority_share
FROM scored
GROUP BY ALL
