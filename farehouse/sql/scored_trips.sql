-- Every silver trip with the true and the predicted class under each saved model.
WITH paired AS (
    SELECT *, unnest((SELECT list(saved) FROM pricing_models AS saved)) AS model FROM silver
), coded AS (
    SELECT *, [
        list_position(model.time_periods, time_period) - 1,
        list_position(model.trip_types, trip_type) - 1,
        list_position(model.vendor_ids, vendor_id) - 1,
        list_position(model.payment_types, payment_type) - 1,
        pickup_hour, pickup_dayofweek, passenger_count
    ] AS x
    FROM paired
), scored AS (
    SELECT *, [model.intercepts[k] + list_sum([model.weights[k][i] * x[i] FOR i IN range(1, 8)])
               FOR k IN [1, 2, 3]] AS scores
    FROM coded
)
SELECT trip_id, pickup_datetime, trip_type, model.model_version, model.model_alias,
    CASE WHEN NOT isnan(fare_per_mile)
        THEN (fare_per_mile > model.p33)::INT + (fare_per_mile > model.p66)::INT END AS fare_label,
    CASE WHEN list_count(x) = 7 THEN list_position(scores, list_max(scores)) - 1 END AS prediction,
    1 / list_sum([exp(score - list_max(scores)) FOR score IN scores]) AS confidence
FROM scored
