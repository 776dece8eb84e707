-- Every requested record with the class that each saved model gives it; null if a field is missing.
WITH paired AS (
    SELECT *, unnest((SELECT list(saved) FROM pricing_models AS saved)) AS model,
        [time_period, trip_type, vendor_id, payment_type,
         pickup_hour, pickup_dayofweek, passenger_count] AS x
    FROM read_requests
), scored AS (
    SELECT *, [model.intercepts[k] + list_sum([model.weights[k][i] * x[i] FOR i IN range(1, 8)])
               FOR k IN [1, 2, 3]] AS scores
    FROM paired
)
SELECT * EXCLUDE (scores), model.model_version, model.model_alias,
    CASE WHEN list_count(x) = 7 THEN list_position(scores, list_max(scores)) - 1 END AS prediction
FROM scored
