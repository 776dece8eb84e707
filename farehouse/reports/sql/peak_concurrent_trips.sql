-- The trips under way are counted one by one at every pickup instant.
WITH instants AS (
    SELECT vendor_id, pickup_datetime AS instant, count(*) AS starts FROM silver GROUP BY ALL
), loads AS (
    SELECT instants.*, count(*) AS under_way
    FROM instants
    JOIN silver ON instants.vendor_id IS NOT DISTINCT FROM silver.vendor_id
        AND pickup_datetime <= instant AND instant < dropoff_datetime
    GROUP BY ALL
)
SELECT vendor_id, instant::DATE AS pickup_date,
    sum(starts)::BIGINT AS pickups,
    max(under_way) AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM loads
GROUP BY ALL
