-- Totals against the sum of their parts, in whole cents.
WITH priced AS (
    SELECT *, [
        (round(x::VARCHAR::DECIMAL(38, 18), 2) * 100)::HUGEINT
        FOR x IN [total_amount, -fare_amount, -extra, -mta_tax, -tip_amount, -tolls_amount]
        IF isfinite(x)
    ] AS cents, CASE WHEN len(cents) = 6 THEN list_sum(cents) END AS gap
    FROM silver
)
SELECT vendor_id, date_trunc('month', pickup_datetime)::DATE AS month_start,
    count(*) AS trip_count,
    count(*) - count(gap) AS incomplete_trips,
    count(*) FILTER (gap <> 0) AS mismatched_trips,
    sum(greatest(gap, 0))::BIGINT AS over_cents,
    sum(greatest(-gap, 0))::BIGINT AS under_cents
FROM priced
GROUP BY ALL
