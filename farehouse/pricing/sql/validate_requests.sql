-- The missing and the out-of-range fields of each requested trip.
WITH checked AS (
    SELECT request_id, position, [
        {name: 'time_period', fits: time_period BETWEEN 0 AND 3},
        {name: 'trip_type', fits: trip_type BETWEEN 0 AND 3},
        {name: 'vendor_id', fits: vendor_id BETWEEN 0 AND 1},
        {name: 'payment_type', fits: payment_type BETWEEN 0 AND 4},
        {name: 'pickup_hour', fits: pickup_hour BETWEEN 0 AND 23},
        {name: 'pickup_dayofweek', fits: pickup_dayofweek BETWEEN 1 AND 7},
        {name: 'passenger_count', fits: passenger_count BETWEEN 1 AND 8}
    ] AS fields
    FROM read_requests
)
SELECT request_id, position,
    len([field FOR field IN fields IF field.fits]) = 7 AS is_valid,
    [field.name FOR field IN fields IF field.fits IS NULL] AS missing_fields,
    [field.name FOR field IN fields IF NOT field.fits] AS out_of_range_fields
FROM checked
