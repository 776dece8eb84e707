-- Each month's thresholds, and its class shares under the served ones.
WITH served AS (SELECT p33, p66 FROM pricing_models WHERE model_alias = 'Production'),
classed AS (
    SELECT *, (fare_per_mile > (SELECT p33 FROM served))::INT
        + (fare_per_mile > (SELECT p66 FROM served))::INT AS fare_label
    FROM model_rows
)
SELECT date_trunc('month', pickup_datetime)::DATE AS month_start,
    count(*) AS trip_count,
    quantile_cont(fare_per_mile, 0.33) AS month_p33,
    quantile_cont(fare_per_mile, 0.66) AS month_p66,
    avg((fare_label = 0)::INT) AS low_share,
    avg((fare_label = 1)::INT) AS mid_share,
    avg((fare_label = 2)::INT) AS high_share
FROM classed
GROUP BY ALL
