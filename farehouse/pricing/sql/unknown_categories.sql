-- The categories in silver that the Production model has no code for.
WITH paired AS (
    SELECT *, (SELECT saved FROM pricing_models AS saved WHERE model_alias = 'Production') AS model
    FROM silver
), stacked AS (
    SELECT pickup_datetime,
        unnest(['time_period', 'trip_type', 'vendor_id', 'payment_type']) AS feature,
        unnest([time_period, trip_type, vendor_id, payment_type]) AS category,
        unnest([model.time_periods, model.trip_types, model.vendor_ids, model.payment_types])
            AS known
    FROM paired
)
SELECT feature, category, count(*) AS trip_count,
    min(pickup_datetime) AS first_seen, max(pickup_datetime) AS last_seen
FROM stacked
WHERE list_contains(known, category) IS NOT TRUE
GROUP BY ALL
