-- The class of every valid record as sent, and after translating its codes into the model's own.
WITH documented AS (
    SELECT *, (SELECT map(list(feature || code), list(category)) FROM request_codes) AS meaning
    FROM scored_records JOIN validate_requests USING (request_id, position)
    WHERE is_valid AND model_alias = 'Production'
), translated AS (
    SELECT *, [
        list_position(model.time_periods, meaning['time_period' || time_period]) - 1,
        list_position(model.trip_types, meaning['trip_type' || trip_type]) - 1,
        list_position(model.vendor_ids, meaning['vendor_id' || vendor_id]) - 1,
        list_position(model.payment_types, meaning['payment_type' || payment_type]) - 1
    ] || x[5:] AS y
    FROM documented
), scored AS (
    SELECT *, [model.intercepts[k] + list_sum([model.weights[k][i] * y[i] FOR i IN range(1, 8)])
               FOR k IN [1, 2, 3]] AS scores
    FROM translated
)
SELECT trip_type, prediction AS sent_class,
    CASE WHEN list_count(y) = 7 THEN list_position(scores, list_max(scores)) - 1 END
        AS translated_class,
    count(*) AS record_count,
    count(*) / sum(count(*)) OVER () AS record_share
FROM scored
GROUP BY trip_type, sent_class, translated_class
