-- The non-empty lines after the header of every readable file, typed, and whether nothing was lost.
WITH lines AS (
    SELECT file_path, unnest(regexp_split_to_array(file_text, '\r?\n')[2:]) AS line
    FROM trip_files
    WHERE len(split(split_part(file_text, chr(10), 1), ',')) = 18
), fields AS (
    SELECT *, [nullif(field, '') FOR field IN split(line, ',')] AS f FROM lines WHERE line <> ''
), typed AS (
    SELECT *, {
        trip_id: try_cast(f[1] AS BIGINT), vendor_id: f[2],
        pickup_datetime: try_cast(f[3] AS TIMESTAMP), dropoff_datetime: try_cast(f[4] AS TIMESTAMP),
        passenger_count: try_cast(f[5] AS INT), trip_distance: try_cast(f[6] AS DOUBLE),
        pickup_latitude: try_cast(f[7] AS DOUBLE), pickup_longitude: try_cast(f[8] AS DOUBLE),
        dropoff_latitude: try_cast(f[9] AS DOUBLE), dropoff_longitude: try_cast(f[10] AS DOUBLE),
        rate_code_id: try_cast(f[11] AS INT), payment_type: f[12],
        fare_amount: try_cast(f[13] AS DOUBLE), extra: try_cast(f[14] AS DOUBLE),
        mta_tax: try_cast(f[15] AS DOUBLE), tip_amount: try_cast(f[16] AS DOUBLE),
        tolls_amount: try_cast(f[17] AS DOUBLE), total_amount: try_cast(f[18] AS DOUBLE)
    } AS trip
    FROM fields
)
SELECT file_path, line, trip,
    len(f) = 18
    AND list_count(f) = list_count(json_extract_string(to_json(trip), '$.*'))
    AND regexp_full_match(concat(f[1], ',', f[5], ',', f[11]), '[-+\d,]*')
    AND regexp_full_match(concat(f[3], f[4]), '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?)*')
    AND NOT regexp_matches(concat(array_to_string(f[5:11] || f[13:], ''), ''), '\s') AS sound
FROM typed
