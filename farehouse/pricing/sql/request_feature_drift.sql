-- The share of every feature value among the model rows and among the valid records.
WITH trained AS (
    UNPIVOT (
        SELECT COLUMNS(['time_period', 'trip_type', 'vendor_id', 'payment_type',
                        'pickup_hour', 'pickup_dayofweek', 'passenger_count'])::VARCHAR
        FROM model_rows
    ) ON COLUMNS(*) INTO NAME feature VALUE feature_value
), sent AS (
    UNPIVOT (
        SELECT read_requests.* EXCLUDE (request_id, position)
        FROM read_requests JOIN validate_requests USING (request_id, position)
        WHERE is_valid
    ) ON COLUMNS(*) INTO NAME feature VALUE code
), both_sides AS (
    SELECT feature, feature_value, 1 AS trips, 0 AS records FROM trained
    UNION ALL
    SELECT feature, coalesce(category, code::VARCHAR), 0, 1
    FROM sent LEFT JOIN request_codes USING (feature, code)
), shares AS (
    SELECT feature, feature_value,
        coalesce(sum(trips) / nullif(sum(sum(trips)) OVER whole, 0), 0) AS trip_share,
        coalesce(sum(records) / nullif(sum(sum(records)) OVER whole, 0), 0) AS request_share
    FROM both_sides
    GROUP BY feature, feature_value
    WINDOW whole AS (PARTITION BY feature)
)
SELECT *, sum(abs(trip_share - request_share)) OVER (PARTITION BY feature) / 2 AS feature_distance
FROM shares
