-- Each category of the model rows with the code that training gives it, and its documented codes.
WITH stacked AS (
    UNPIVOT (SELECT time_period, trip_type, vendor_id, payment_type FROM model_rows)
    ON time_period, trip_type, vendor_id, payment_type INTO NAME feature VALUE category
), counted AS (
    SELECT feature, category, count(*) AS trip_count FROM stacked GROUP BY ALL
), documented AS (
    SELECT feature, category, min(code) AS documented_code FROM request_codes GROUP BY ALL
)
SELECT feature, category,
    (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INTEGER AS code,
    trip_count, documented_code
FROM counted LEFT JOIN documented USING (feature, category)
