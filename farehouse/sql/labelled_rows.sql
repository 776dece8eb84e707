-- The model rows with their class. Nine places remove the noise of interpolating equal values.
SELECT *, (fare_per_mile > round(p33, 9))::INT + (fare_per_mile > round(p66, 9))::INT AS fare_label
FROM (
    SELECT *,
        quantile_cont(fare_per_mile, 0.33) OVER () AS p33,
        quantile_cont(fare_per_mile, 0.66) OVER () AS p66
    FROM model_rows
)
