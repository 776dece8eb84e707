-- One row of integers for each requested trip.
WITH elements AS (
    SELECT request_id, generate_subscripts(records, 1)::INT - 1 AS position, unnest(records) AS item
    FROM request_bodies
), typed AS (
    SELECT *, [
        try_cast(regexp_extract(json_extract_string(item, '$.' || field), '^-?[0-9]+$') AS INT)
        FOR field IN ['time_period', 'trip_type', 'vendor_id', 'payment_type',
                      'pickup_hour', 'pickup_dayofweek', 'passenger_count']
    ] AS x
    FROM elements
)
SELECT request_id, position,
    x[1] AS time_period, x[2] AS trip_type, x[3] AS vendor_id, x[4] AS payment_type,
    x[5] AS pickup_hour, x[6] AS pickup_dayofweek, x[7] AS passenger_count
FROM typed
