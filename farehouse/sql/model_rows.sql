-- The trips with a fare per mile and all features.
SELECT *
FROM silver
WHERE vendor_id IS NOT NULL AND payment_type IS NOT NULL AND NOT isnan(fare_per_mile)
